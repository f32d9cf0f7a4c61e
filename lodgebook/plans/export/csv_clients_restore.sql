-- uses: csv_lines
WITH records AS (
    SELECT *, try_cast(texts[2] AS JSON) AS card, try_cast(texts[5] AS JSON) AS ordered
    FROM csv_lines
    WHERE folder = 'clients' AND number > 1
)
SELECT integers[1] AS client_id,
       card ->> '$.Фамилия' AS last_name,
       card ->> '$."Имя/Отчество"' AS given_names,
       try_strptime(regexp_extract(card ->> '$."Дата рождения"', '^\d{4}-\d\d-\d\d$'), '%Y-%m-%d')::DATE AS birth_date,
       card ->> '$.Пол' AS sex,
       card ->> '$."Место рождения"' AS birth_place,
       card ->> '$."Документ, удостоверяющий личность"' AS id_document,
       try_cast(regexp_extract(card ->> '$."Серия/номер"', '^([+-]?\d+)(\.\d+)?$', 1) AS INT) AS id_number,
       try_strptime(regexp_extract(card ->> '$."Дата выдачи"', '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS issue_date,
       card ->> '$."Код подразделения"' AS issuer_code,
       card ->> '$."Кем выдан"' AS issuer,
       card ->> '$."Адрес места жительства (регистрации)"' AS address,
       dates[3] AS arrival_date,
       integers[4] AS duration_days,
       CASE WHEN json_type(ordered) = 'ARRAY' THEN ordered ->> '$[*]' END AS services,
       integers[6] AS room_id
FROM records
