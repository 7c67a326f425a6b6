SELECT categorie, (row_number() OVER (PARTITION BY categorie ORDER BY count(*) DESC, word))::INTEGER AS rank_no,
       word, count(*) AS n_occurrences, count(DISTINCT isbn) AS n_books
FROM (SELECT categorie, isbn, unnest(@words(titre)) AS word FROM books)
GROUP BY categorie, word
QUALIFY rank_no <= 20
