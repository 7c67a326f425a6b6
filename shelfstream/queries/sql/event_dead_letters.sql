SELECT seq, raw, IF(doc IS NULL, 'malformed', IF(isbn IS NULL, 'bad_isbn', 'unknown_action')) AS reason
FROM json_events
WHERE origin = 'topic' AND (isbn IS NULL OR coalesce(action, '') NOT IN ('pret', 'retour'))
