SELECT * FROM served_books
