-- uses: csv_lines
WITH headers AS (SELECT folder, arg_min(texts, file_id) AS names FROM csv_lines WHERE number = 1 GROUP BY folder),
headings AS (SELECT folder, generate_subscripts(names, 1) AS place, unnest(names) AS column_name FROM headers)
SELECT headings.folder, (place - 1)::INT AS pos, column_name,
       CASE count(texts[place]) WHEN 0 THEN 'string' WHEN count(integers[place]) THEN 'integer'
            WHEN count(dates[place]) THEN 'date' ELSE 'string' END AS inferred_type,
       count(number) AS records, count(number) - count(texts[place]) AS empty_values,
       coalesce(max(length(texts[place])), 0)::INT AS max_length
FROM headings LEFT JOIN csv_lines ON csv_lines.folder = headings.folder AND number > 1
GROUP BY headings.folder, place, column_name
