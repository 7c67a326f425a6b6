WITH asked AS (
    SELECT request_id, coalesce(page_no, 1)::BIGINT AS page, coalesce(page_size, 10)::BIGINT AS size
    FROM desk_requests
    WHERE route = 'livres'
), listed AS (
    SELECT row_number() OVER (ORDER BY first_seq) AS book_no, * EXCLUDE (first_seq) FROM served_books
)
SELECT request_id, listed.*
FROM asked JOIN listed ON book_no > (page - 1) * size AND book_no <= page * size
WHERE page >= 1 AND size >= 1
