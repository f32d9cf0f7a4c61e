SELECT doc_key, 'client' AS doc_type, envelope_id, client_id, card.last_name, card.address,
       strftime(card.birth_date, '%Y-%m-%d') AS birth_date_text,
       strftime(card.issue_date, '%d/%m/%Y') AS issue_date_text,
       strftime(arrival_date, '%d/%m/%Y') AS arrival_date_text, duration_days, services, room_id
FROM registrations
