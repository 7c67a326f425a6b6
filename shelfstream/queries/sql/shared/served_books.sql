SELECT b.isbn, titre, auteur, categorie, date_publication, b.stock_initial,
       coalesce(o.stock_actuel, 0) AS stock_actuel, first_seq
FROM books b LEFT JOIN opening_stock o USING (isbn)
