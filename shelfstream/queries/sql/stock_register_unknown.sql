SELECT isbn, stock_initial, stock_actuel FROM start_stock
