SELECT categorie, count(*) AS n_books, count(*) FILTER (stock_actuel > 0) AS n_available,
       sum(coalesce(stock_actuel, 0))::BIGINT AS copies_on_shelf
FROM books LEFT JOIN final_stock USING (isbn)
GROUP BY categorie
