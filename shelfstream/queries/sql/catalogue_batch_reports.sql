SELECT 'categorie' AS report, categorie AS label, count(DISTINCT isbn) AS n_isbns,
       sum(nb_exemplaires)::BIGINT AS copies
FROM typed_records GROUP BY categorie
UNION ALL
(SELECT 'auteur', auteur, NULL, sum(nb_exemplaires)::BIGINT AS copies
 FROM typed_records GROUP BY auteur ORDER BY copies DESC NULLS LAST, auteur NULLS LAST LIMIT 3)
UNION ALL
SELECT 'annee', year(date_publication)::VARCHAR, count(DISTINCT isbn), NULL FROM typed_records GROUP BY 2
UNION ALL
SELECT 'stock', isbn, NULL, sum(nb_exemplaires)::BIGINT FROM typed_records WHERE isbn IS NOT NULL GROUP BY isbn
