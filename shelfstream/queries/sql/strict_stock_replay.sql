WITH RECURSIVE steps AS (
    SELECT isbn, 0::BIGINT AS turn, stock_actuel AS stock, FALSE AS granted, 0::BIGINT AS refused
    FROM start_stock
    UNION ALL
    SELECT m.isbn, m.turn, IF(action = 'pret' AND stock < q, stock, stock + delta),
           action = 'pret' AND stock >= q, IF(action = 'pret' AND stock < q, q, 0)
    FROM steps s JOIN moves m ON m.isbn = s.isbn AND m.turn = s.turn + 1
)
SELECT isbn, arg_max(stock, turn) AS stock_actuel, count(*) FILTER (granted) AS n_granted,
       count(*) FILTER (refused > 0) AS n_refused, sum(refused)::BIGINT AS copies_refused
FROM steps
GROUP BY isbn
