WITH RECURSIVE steps AS (
    SELECT isbn, coalesce(stock_actuel, 0) AS stock, 0::BIGINT AS turn, o.isbn IS NOT NULL AS before_stop
    FROM opening_stock o FULL JOIN (SELECT DISTINCT isbn FROM topic_events) USING (isbn)
    UNION ALL
    SELECT e.isbn,
           CASE action WHEN 'pret' THEN greatest(stock - q, 0) WHEN 'retour' THEN stock + q ELSE stock END,
           e.turn, e.seq <= (SELECT max(seq) FROM topic_messages WHERE logged_at < '2026-02-15')
    FROM steps s JOIN topic_events e ON e.isbn = s.isbn AND e.turn = s.turn + 1
)
SELECT isbn, arg_max(stock, turn) FILTER (before_stop) AS stock_at_stop, arg_max(stock, turn) AS stock_actuel,
       max(turn) AS n_messages
FROM steps
GROUP BY isbn
