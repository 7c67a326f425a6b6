SELECT auteur, sum(copies)::BIGINT AS total_exemplaires FROM typed_holdings GROUP BY auteur
