SELECT grouping(bibliotheque, categorie, annee)::INTEGER AS rolled_up, bibliotheque, categorie, annee,
       count(DISTINCT isbn) AS n_isbns, sum(copies)::BIGINT AS copies
FROM typed_holdings
GROUP BY CUBE (bibliotheque, categorie, annee)
HAVING count(*) > 0
