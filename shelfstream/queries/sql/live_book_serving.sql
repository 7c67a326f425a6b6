WITH asked AS (
    SELECT *, coalesce(page_no, 1)::BIGINT AS page, coalesce(page_size, 10)::BIGINT AS size
    FROM desk_requests
    WHERE route IN ('livre', 'livres')
), listed AS (
    SELECT row_number() OVER (ORDER BY first_seq) AS book_no, * EXCLUDE (first_seq) FROM served_books
), shown AS (
    SELECT request_id, b.* REPLACE (coalesce(
        (SELECT arg_max(stock, seq) FROM ledger l WHERE l.isbn = b.isbn AND l.logged_at <= a.received_at), stock_actuel
    ) AS stock_actuel)
    FROM asked a JOIN listed b ON IF(
        route = 'livre', a.isbn = b.isbn AND a.isbn <> '',
        page >= 1 AND size >= 1 AND book_no > (page - 1) * size AND book_no <= page * size
    )
)
SELECT request_id, route, coalesce(book_no, 0) AS book_no, shown.* EXCLUDE (request_id, book_no),
       stock_actuel > 0 AS disponible
FROM asked LEFT JOIN shown USING (request_id)
