WITH RECURSIVE known AS MATERIALIZED (
    SELECT request_id, route, isbn, row_number() OVER (PARTITION BY isbn ORDER BY request_id) AS turn
    FROM judged_requests
    WHERE status IN ('accepted', 'out_of_stock')
), steps AS (
    SELECT isbn, 0::BIGINT AS turn, FALSE AS refused, stock_actuel AS stock FROM served_books
    UNION ALL
    SELECT e.isbn, e.turn, route = 'emprunter' AND stock <= 0,
           CASE WHEN route = 'retourner' THEN stock + 1 WHEN stock > 0 THEN stock - 1 ELSE stock END
    FROM steps s JOIN known e ON e.isbn = s.isbn AND e.turn = s.turn + 1
)
SELECT request_id, route, isbn, IF(refused, 'out_of_stock', 'accepted') AS status, stock AS stock_actuel
FROM known JOIN steps USING (isbn, turn)
UNION ALL
SELECT request_id, route, coalesce(isbn, ''), status, NULL
FROM judged_requests
WHERE status IN ('blank_isbn', 'unknown_isbn')
