SELECT * FROM delivered_books
