WITH RECURSIVE steps AS (
    SELECT isbn, coalesce(stock_initial, 0) AS stock_initial, coalesce(stock_actuel, 0) AS stock,
           0::BIGINT AS turn
    FROM saved_stock FULL JOIN (SELECT DISTINCT isbn FROM topic_events) USING (isbn)
    UNION ALL
    SELECT e.isbn, stock_initial,
           CASE action WHEN 'pret' THEN greatest(stock - q, 0) WHEN 'retour' THEN stock + q ELSE stock END, e.turn
    FROM steps s JOIN topic_events e ON e.isbn = s.isbn AND e.turn = s.turn + 1
)
SELECT isbn, stock_initial, arg_max(stock, turn) AS stock_actuel FROM steps GROUP BY ALL
