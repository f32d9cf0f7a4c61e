-- Every line of the archived CSV files, the header as number 1, with its fields as text, integers and dates.
WITH files AS (SELECT file_id, folder, regexp_extract_all(file_text, '(?:"[^"]*"|[^"\n])+') AS lines FROM csv_files),
lines AS (SELECT file_id, folder, generate_subscripts(lines, 1) AS number, unnest(lines) AS line FROM files)
SELECT file_id, folder, number,
       list_transform(regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1), lambda field:
           nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')) AS texts,
       list_transform(texts, lambda text:
           CASE WHEN regexp_full_match(text, '[+-]?\d+') THEN try_cast(text AS BIGINT) END) AS integers,
       list_transform(texts, lambda text:
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_cast(text AS DATE) END) AS dates
FROM lines
