SELECT request_id, r.isbn, coalesce(o.stock_actuel, 0) AS snapshot_stock,
       coalesce(arg_max(l.stock, l.seq), snapshot_stock) AS live_stock,
       CASE WHEN snapshot_stock > 0 AND live_stock <= 0 THEN 'wrongly_accepted'
            WHEN snapshot_stock <= 0 AND live_stock > 0 THEN 'wrongly_refused' ELSE 'same' END AS verdict
FROM desk_requests r
LEFT JOIN opening_stock o ON o.isbn = r.isbn
LEFT JOIN ledger l ON l.isbn = r.isbn AND l.logged_at <= r.received_at
WHERE route = 'emprunter' AND r.isbn IS NOT NULL
GROUP BY request_id, r.isbn, o.stock_actuel
