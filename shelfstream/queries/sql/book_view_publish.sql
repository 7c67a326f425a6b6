SELECT isbn, titre, auteur, categorie, date_publication, b.stock_initial,
       coalesce(s.stock_actuel, 0) AS stock_actuel, first_seq
FROM books b LEFT JOIN saved_stock s USING (isbn)
