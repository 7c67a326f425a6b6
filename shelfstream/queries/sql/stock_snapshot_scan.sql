SELECT * FROM saved_stock
