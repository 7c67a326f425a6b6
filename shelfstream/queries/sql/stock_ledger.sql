SELECT seq, isbn, delta, stock AS stock_actuel FROM ledger
