SELECT annee, count(DISTINCT isbn) AS nb_livres_distincts FROM typed_holdings GROUP BY annee
