SELECT isbn, stock_initial, coalesce(last_stock, stock_actuel) AS stock_actuel, registered
FROM start_stock LEFT JOIN (SELECT isbn, arg_max(stock, seq) AS last_stock FROM ledger GROUP BY isbn) USING (isbn)
