WITH typed AS (
    SELECT * REPLACE (IF(route = 'retourner', @trim(isbn), isbn) AS isbn)
    FROM desk_requests
    WHERE route IN ('emprunter', 'retourner')
)
SELECT r.*,
       CASE WHEN route = 'retourner' AND r.isbn = '' THEN 'blank_isbn'
            WHEN coalesce(b.isbn, '') = '' THEN 'unknown_isbn'
            WHEN route = 'emprunter' AND stock_actuel <= 0 THEN 'out_of_stock'
            ELSE 'accepted' END AS status
FROM typed r LEFT JOIN served_books b ON r.isbn = b.isbn
