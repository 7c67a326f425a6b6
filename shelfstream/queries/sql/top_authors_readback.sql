SELECT (row_number() OVER (ORDER BY sum(copies) DESC, auteur NULLS LAST))::INTEGER AS rank_no, auteur,
       sum(copies)::BIGINT AS nb_exemplaires
FROM typed_holdings
WHERE copies IS NOT NULL
GROUP BY auteur
QUALIFY rank_no <= 3
