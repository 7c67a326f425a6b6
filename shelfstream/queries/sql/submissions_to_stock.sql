WITH RECURSIVE accepted AS MATERIALIZED (
    SELECT isbn, action, q, row_number() OVER (PARTITION BY isbn ORDER BY seq) AS turn
    FROM judged_submissions
    WHERE status = 'accepted'
), steps AS (
    SELECT isbn, coalesce(stock_initial, 0) AS stock_initial, coalesce(stock_actuel, 0) AS stock,
           0::BIGINT AS turn
    FROM opening_stock FULL JOIN (SELECT DISTINCT isbn FROM accepted) USING (isbn)
    UNION ALL
    SELECT e.isbn, stock_initial,
           CASE action WHEN 'pret' THEN greatest(stock - q, 0) WHEN 'retour' THEN stock + q ELSE stock END, e.turn
    FROM steps s JOIN accepted e ON e.isbn = s.isbn AND e.turn = s.turn + 1
)
SELECT isbn, stock_initial, arg_max(stock, turn) AS stock_actuel, max(turn) AS n_events FROM steps GROUP BY ALL
