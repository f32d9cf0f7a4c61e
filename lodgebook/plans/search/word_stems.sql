-- The Snowball Russian stem of every word, one step at a time on the region behind its first vowel.
-- uses: all_words
WITH regions AS (
    SELECT word, replace(word, 'ё', 'е') AS folded,
           regexp_extract(folded, '^[^аеиоуыэюя]*[аеиоуыэюя]?') AS head,
           folded[length(head) + 1:] AS rv,
           length(regexp_extract(folded, '^(?:[^аеиоуыэюя]*[аеиоуыэюя]+[^аеиоуыэюя]){2}|^.*')) AS before_r2
    FROM (SELECT DISTINCT word FROM all_words)
),
-- The published endings. Those in a first group count only behind а or я, which stays.
attempts AS (
    SELECT *,
           regexp_replace(rv, '(?:([ая])(?:в|вши|вшись)|ив|ивши|ившись|ыв|ывши|ывшись)$', '\1') AS no_gerund,
           regexp_replace(rv, '(?:ся|сь)$', '') AS plain,
           regexp_replace(
               plain, '(?:ее|ие|ые|ое|ими|ыми|ей|ий|ый|ой|ем|им|ым|ом|его|ого|ему|ому|их|ых|ую|юю|ая|яя|ою|ею)$', ''
           ) AS no_adjective,
           regexp_replace(no_adjective, '(?:([ая])(?:ем|нн|вш|ющ|щ)|ивш|ывш|ующ)$', '\1') AS no_participle,
           regexp_replace(
               plain,
               '(?:([ая])(?:ла|на|ете|йте|ли|й|л|ем|н|ло|но|ет|ют|ны|ть|ешь|нно)|ила|ыла|ена|ейте|уйте|ите|или|ыли'
                   || '|ей|уй|ил|ыл|им|ым|ен|ило|ыло|ено|ят|ует|уют|ит|ыт|ены|ить|ыть|ишь|ую|ю)$',
               '\1'
           ) AS no_verb,
           regexp_replace(
               plain,
               '(?:а|ев|ов|ие|ье|е|иями|ями|ами|еи|ии|и|ией|ей|ой|ий|й|иям|ям|ием|ем|ам|ом|о|у|ах|иях|ях|ы|ь'
                   || '|ию|ью|ю|ия|ья|я)$',
               ''
           ) AS no_noun
    FROM regions
),
uninflected AS (
    SELECT word, head, before_r2, regexp_replace(
        CASE WHEN no_gerund != rv THEN no_gerund WHEN no_adjective != plain THEN no_participle
             WHEN no_verb != plain THEN no_verb ELSE no_noun END,
        'и$', ''
    ) AS rest
    FROM attempts
),
underived AS (
    SELECT word, head, regexp_replace(rest, 'ость?$', '') AS cut,
           CASE WHEN length(head || cut) >= before_r2 THEN cut ELSE rest END AS base
    FROM uninflected
)
SELECT word, head || CASE WHEN base LIKE '%ь' THEN base[:-2]
                          ELSE regexp_replace(regexp_replace(base, 'ейше?$', ''), 'нн$', 'н') END AS stem
FROM underived
