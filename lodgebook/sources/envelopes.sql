-- Every delivered envelope of both collections with its typed fields and, if it is rejected, the reason.
WITH files AS (
    SELECT *, CASE WHEN json_valid(file_text) THEN json_type(file_text) = 'ARRAY' ELSE false END AS readable
    FROM room_files
),
delivered AS (
    SELECT DISTINCT 'client' AS collection, seq AS source_id, 0 AS item_pos, sent_at,
           CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS readable,
           CASE WHEN readable THEN payload::JSON END AS envelope
    FROM guest_feed
    UNION ALL
    SELECT 'room', file_id, generate_subscripts(items, 1) - 1, sent_at, readable, unnest(items)
    FROM (SELECT *, CASE WHEN readable THEN json_extract(file_text, '$[*]') ELSE [NULL] END AS items FROM files)
),
opened AS (
    SELECT *,
           CASE WHEN collection = 'client' THEN json_extract(envelope, '$.body') END AS guest,
           CASE WHEN collection = 'room' THEN json_extract(envelope, '$.body') END AS room,
           json_extract(guest, '$.карточка_регистрации') AS card,
           json_extract(guest, '$.услуга') AS ordered
    FROM delivered
),
sent AS (
    SELECT *,
           [json_extract(envelope, '$.id'), json_extract(guest, '$.id_клиента'), json_extract(card, '$."Серия/номер"'),
            json_extract(guest, '$.продолжительность_проживания'), json_extract(guest, '$.id_номера'),
            json_extract(room, '$.стоимость_день')] AS sent_numbers,
           [card ->> '$."Дата рождения"', card ->> '$."Дата выдачи"', guest ->> '$.дата_прибытия'] AS sent_dates
    FROM opened
),
coerced AS (
    SELECT *,
           list_transform(sent_numbers, lambda value: CASE
               WHEN regexp_full_match(value ->> '$', '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN try_cast(split_part(value ->> '$', '.', 1) AS BIGINT)
               WHEN json_type(value) = 'DOUBLE' THEN try_cast(trunc(try_cast(value AS DOUBLE)) AS BIGINT)
           END) AS numbers,
           list_transform(sent_dates, lambda value, i: CASE
               WHEN i = 1 AND regexp_full_match(value, '\d{4}-\d\d-\d\d') THEN try_strptime(value, '%Y-%m-%d')
               WHEN i > 1 AND regexp_full_match(value, '\d\d/\d\d/\d{4}') THEN try_strptime(value, '%d/%m/%Y')
           END::DATE) AS dates
    FROM sent
)
SELECT collection, source_id, item_pos::INT AS item_pos, sent_at,
       CASE WHEN json_type(envelope, '$.index') = 'VARCHAR' THEN nullif(envelope ->> '$.index', '') END AS doc_key,
       numbers[1] AS envelope_id,
       numbers[2] AS client_id,
       card ->> '$.Фамилия' AS last_name,
       card ->> '$."Имя/Отчество"' AS given_names,
       dates[1] AS birth_date,
       card ->> '$.Пол' AS sex,
       card ->> '$."Место рождения"' AS birth_place,
       card ->> '$."Документ, удостоверяющий личность"' AS id_document,
       try_cast(numbers[3] AS INT) AS id_number,
       dates[2] AS issue_date,
       card ->> '$."Код подразделения"' AS issuer_code,
       card ->> '$."Кем выдан"' AS issuer,
       card ->> '$."Адрес места жительства (регистрации)"' AS address,
       dates[3] AS arrival_date,
       try_cast(numbers[4] AS INT) AS duration_days,
       CASE json_type(ordered) WHEN 'ARRAY' THEN ordered ->> '$[*]' WHEN 'VARCHAR' THEN [ordered ->> '$'] END
           AS services,
       CASE collection WHEN 'client' THEN numbers[5] ELSE envelope_id END AS room_id,
       room ->> '$.описание_номера' AS description,
       try_cast(numbers[6] AS INT) AS price_per_day,
       CASE
           WHEN NOT readable THEN 'unreadable'
           WHEN doc_key IS NULL OR envelope_id IS NULL OR json_type(envelope, '$.body') IS DISTINCT FROM 'OBJECT'
               THEN 'unsound'
           WHEN client_id IS NULL AND json_type(sent_numbers[2]) != 'NULL' THEN 'client_id'
           WHEN json_type(card) NOT IN ('OBJECT', 'NULL') THEN 'card'
           WHEN birth_date IS NULL AND sent_dates[1] IS NOT NULL THEN 'birth_date'
           WHEN id_number IS NULL AND json_type(sent_numbers[3]) != 'NULL' THEN 'id_number'
           WHEN issue_date IS NULL AND sent_dates[2] IS NOT NULL THEN 'issue_date'
           WHEN arrival_date IS NULL AND sent_dates[3] IS NOT NULL THEN 'arrival_date'
           WHEN duration_days IS NULL AND json_type(sent_numbers[4]) != 'NULL' THEN 'duration_days'
           WHEN services IS NULL AND json_type(ordered) != 'NULL' THEN 'services'
           WHEN room_id IS NULL AND json_type(sent_numbers[5]) != 'NULL' THEN 'room_id'
           WHEN price_per_day IS NULL AND json_type(sent_numbers[6]) != 'NULL' THEN 'price_per_day'
       END AS reason
FROM coerced
