SELECT canonical AS auteur, n_spellings, sum(nb_exemplaires)::BIGINT AS total_exemplaires
FROM author_clusters LEFT JOIN clean_holdings USING (auteur)
GROUP BY canonical, n_spellings
