WITH RECURSIVE letters AS (
    SELECT seq, q, IF(doc IS NULL, 'malformed', IF(e.isbn IS NULL, 'bad_isbn', 'unknown_action')) AS reason,
           coalesce(e.isbn, o.isbn) AS book,
           replace(replace(lower(@trim(action)), chr(234), 'e'), 'e' || chr(770), 'e') AS meant
    FROM json_events e
    JOIN (SELECT DISTINCT seq, msg_key FROM topic_messages) USING (seq)
    LEFT JOIN opening_stock o ON o.isbn = msg_key
    WHERE origin = 'topic' AND (e.isbn IS NULL OR coalesce(action, '') NOT IN ('pret', 'retour'))
), queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY isbn ORDER BY is_repair, seq) AS turn
    FROM (
        SELECT seq, isbn, action, q, FALSE AS is_repair FROM topic_events
        UNION ALL
        SELECT seq, book, meant, q, TRUE FROM letters WHERE book <> '' AND meant IN ('pret', 'retour')
    )
), steps AS (
    SELECT isbn, coalesce(stock_actuel, 0) AS stock, 0::BIGINT AS turn
    FROM (SELECT DISTINCT isbn FROM queue) LEFT JOIN opening_stock USING (isbn)
    UNION ALL
    SELECT e.isbn, CASE action WHEN 'pret' THEN greatest(stock - q, 0) WHEN 'retour' THEN stock + q ELSE stock END, e.turn
    FROM steps s JOIN queue e ON e.isbn = s.isbn AND e.turn = s.turn + 1
)
SELECT l.seq, reason, r.isbn IS NOT NULL AS repaired, r.isbn, action, r.q AS quantite, stock AS stock_actuel
FROM letters l
LEFT JOIN queue r ON r.is_repair AND r.seq = l.seq
LEFT JOIN steps s ON s.isbn = r.isbn AND s.turn = r.turn
