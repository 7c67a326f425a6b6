SELECT isbn, stock_initial, stock_actuel FROM opening_stock
