WITH asked AS (
    SELECT request_id, coalesce(page_no, 1) AS page_no, coalesce(page_size, 10) AS page_size,
           (SELECT count(*) FROM books) AS total
    FROM desk_requests
    WHERE route = 'livres'
)
SELECT request_id, page_no, page_size, least(page_no, page_size) >= 1 AS is_valid, total,
       IF(is_valid, ceil(total / page_size)::BIGINT, NULL) AS n_pages,
       IF(is_valid, page_no > 1, NULL) AS has_prev,
       IF(is_valid, page_no::BIGINT * page_size < total, NULL) AS has_next
FROM asked
