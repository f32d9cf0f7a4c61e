-- For each saved search, and the luxury phrase, how often it occurs in each stored or incoming document.
-- uses: all_terms
WITH wanted AS (SELECT *, count(*) OVER (PARTITION BY owner) AS needed FROM all_terms WHERE source = 'request'),
places AS (
    SELECT wanted.owner AS request, text.source, text.owner
    FROM wanted JOIN all_terms AS text USING (field_name, term)
    WHERE text.source IN ('stored', 'incoming')
    GROUP BY wanted.owner, needed, text.source, text.owner, text.element, text.pos - wanted.pos
    HAVING count(*) = needed
)
SELECT request, try_cast(request AS BIGINT) AS request_id, source, owner, count(*)::INT AS phrase_freq
FROM places
GROUP BY ALL
