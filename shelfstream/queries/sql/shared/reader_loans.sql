SELECT * FROM reader_moves WHERE action = 'pret'
