SELECT * FROM isbn_forms WHERE n_holdings + n_movements > 0
