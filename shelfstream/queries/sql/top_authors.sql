SELECT auteur, sum(copies)::BIGINT AS total_exemplaires
FROM typed_holdings
GROUP BY auteur
ORDER BY total_exemplaires DESC NULLS LAST, auteur NULLS LAST
LIMIT 3
