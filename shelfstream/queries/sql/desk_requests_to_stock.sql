WITH RECURSIVE accepted AS MATERIALIZED (
    SELECT isbn, route = 'emprunter' AS is_loan, row_number() OVER (PARTITION BY isbn ORDER BY request_id) AS turn
    FROM judged_requests
    WHERE status = 'accepted'
), steps AS (
    SELECT isbn, coalesce(stock_initial, 0) AS stock_initial, coalesce(stock_actuel, 0) AS stock,
           0::BIGINT AS n_loans, 0::BIGINT AS turn
    FROM opening_stock FULL JOIN (SELECT DISTINCT isbn FROM accepted) USING (isbn)
    UNION ALL
    SELECT e.isbn, stock_initial, IF(is_loan, greatest(stock - 1, 0), stock + 1),
           n_loans + is_loan::INTEGER, e.turn
    FROM steps s JOIN accepted e ON e.isbn = s.isbn AND e.turn = s.turn + 1
)
SELECT isbn, stock_initial, stock AS stock_actuel, n_loans, turn - n_loans AS n_returns
FROM steps
QUALIFY turn = max(turn) OVER (PARTITION BY isbn)
