SELECT * REPLACE (@int(nb_exemplaires) AS nb_exemplaires)
FROM trimmed_holdings
WHERE @int(nb_exemplaires) IS NOT NULL
