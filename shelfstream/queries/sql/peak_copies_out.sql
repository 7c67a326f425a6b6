WITH RECURSIVE steps AS (
    SELECT isbn, 0::BIGINT AS turn, 0::BIGINT AS copies_out, NULL::TIMESTAMP AS logged_at FROM books
    UNION ALL
    SELECT m.isbn, m.turn, greatest(copies_out - delta, 0), m.logged_at
    FROM steps s JOIN moves m ON m.isbn = s.isbn AND m.turn = s.turn + 1
)
SELECT isbn, stock_initial AS copies, copies_out AS peak_out, logged_at AS peak_at,
       greatest(copies_out - greatest(stock_initial, 0), 0) AS copies_short
FROM books JOIN steps USING (isbn)
QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY copies_out DESC, turn) = 1
