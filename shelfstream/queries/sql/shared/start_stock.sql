SELECT isbn, coalesce(stock_initial, 0) AS stock_initial, coalesce(stock_actuel, 0) AS stock_actuel,
       o.isbn IS NULL AS registered
FROM opening_stock o FULL JOIN (SELECT DISTINCT isbn FROM moves) USING (isbn)
