SELECT request_id, r.isbn, s.isbn IS NOT NULL AS found, stock_initial, stock_actuel
FROM desk_requests r LEFT JOIN opening_stock s ON s.isbn = nullif(r.isbn, '')
WHERE route = 'stock'
