SELECT seq, isbn, logged_at, IF(stock > 0, 'back_in_stock', 'out_of_stock') AS alert, stock AS stock_actuel
FROM ledger
WHERE (stock_before > 0) <> (stock > 0)
