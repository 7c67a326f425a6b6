SELECT *, row_number() OVER (PARTITION BY isbn ORDER BY seq) AS turn
FROM json_events
WHERE origin = 'topic' AND isbn IS NOT NULL
