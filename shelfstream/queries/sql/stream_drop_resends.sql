SELECT * FROM first_sendings
