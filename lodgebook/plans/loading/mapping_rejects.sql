-- uses: envelopes
SELECT collection, source_id, item_pos, doc_key, reason FROM envelopes WHERE reason IS NOT NULL
