-- The words of every text that any query analyzes, with their positions. `owner` names a document, a saved
-- search, an envelope or a catalog entry. The pattern covers the scripts that the tables are written in.
-- uses: envelopes, catalog_entries
WITH cards AS (
    SELECT doc_key, card.last_name, card.given_names, card.sex, card.birth_place, card.id_document,
           card.issuer_code, card.issuer, card.address
    FROM registrations
),
texts AS (
    SELECT 'stored' AS source, 'description' AS field_name, doc_key AS owner, 1 AS element, description AS text
    FROM rooms
    UNION ALL
    SELECT 'stored', 'services', doc_key, generate_subscripts(services, 1), unnest(services) FROM registrations
    UNION ALL
    SELECT 'stored', name, doc_key, 1, value FROM (UNPIVOT cards ON COLUMNS(* EXCLUDE (doc_key)))
    UNION ALL
    SELECT 'request', field_name, request_id::VARCHAR, 1, phrase FROM search_requests
    UNION ALL
    SELECT 'request', 'description', 'luxury', 1, 'Мы рады предложить'
    UNION ALL
    SELECT 'incoming', 'description', source_id || '/' || item_pos, 1, description
    FROM envelopes WHERE collection = 'room' AND reason IS NULL
    UNION ALL
    SELECT 'catalog', 'description', catalog_id || '/' || pos, 1, description FROM catalog_entries WHERE is_text
),
split AS (
    SELECT *, list_filter(
        regexp_extract_all(lower(text), '(?:\pL\pM*(?:[.''’:]\pL\pM*)*|\p{Nd}(?:[.,;''’]\p{Nd})*|_)+'),
        lambda piece: trim(piece, '_') != ''
    ) AS words
    FROM texts
    WHERE text IS NOT NULL
),
started AS (
    SELECT *, sum(len(words) + 100) OVER (PARTITION BY source, field_name, owner ORDER BY element) - len(words) - 100
           AS start
    FROM split
),
placed AS (
    SELECT source, field_name, owner, element, (start + generate_subscripts(words, 1) - 1)::INT AS pos,
           unnest(words) AS word
    FROM started
),
-- Snowball's 159 Russian stop words.
stop_words AS (
    SELECT unnest(regexp_extract_all('
        и в во не что он на я с со как а то все она так его но да ты к у же вы за бы по только ее мне
        было вот от меня еще нет о из ему теперь когда даже ну вдруг ли если уже или ни быть был него
        до вас нибудь опять уж вам сказал ведь там потом себя ничего ей может они тут где есть надо ней
        для мы тебя их чем была сам чтоб без будто человек чего раз тоже себе под жизнь будет ж тогда
        кто этот говорил того потому этого какой совсем ним здесь этом один почти мой тем чтобы нее
        кажется сейчас были куда зачем сказать всех никогда сегодня можно при наконец два об другой
        хоть после над больше тот через эти нас про всего них какая много разве сказала три эту моя
        впрочем хорошо свою этой перед иногда лучше чуть том нельзя такой им более всегда конечно всю
        между', '\S+')) AS word
)
SELECT *, word IN (SELECT word FROM stop_words) AS is_stop FROM placed
