SELECT * EXCLUDE (bibliotheque) FROM clean_holdings
