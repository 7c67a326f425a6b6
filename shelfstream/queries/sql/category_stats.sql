SELECT categorie, count(DISTINCT isbn) AS nb_titres_distincts, sum(copies)::BIGINT AS total_exemplaires
FROM typed_holdings
GROUP BY categorie
