SELECT d.* EXCLUDE (n_holdings, first_file),
       CASE WHEN b.isbn IS NULL THEN 'inserted'
            WHEN (d.titre, d.auteur, d.categorie, d.date_publication, d.stock_initial)
               = (b.titre, b.auteur, b.categorie, b.date_publication, b.stock_initial) THEN 'unchanged'
            ELSE 'updated' END AS change
FROM delivered_books d LEFT JOIN books b ON d.isbn = b.isbn
UNION ALL
SELECT * EXCLUDE (n_holdings, first_seq), 'withdrawn' FROM books ANTI JOIN delivered_books USING (isbn)
