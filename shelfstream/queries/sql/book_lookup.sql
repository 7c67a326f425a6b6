SELECT request_id, r.isbn, b.isbn IS NOT NULL AS found, b.* EXCLUDE (isbn, first_seq)
FROM desk_requests r LEFT JOIN served_books b ON b.isbn = nullif(r.isbn, '')
WHERE route = 'livre'
