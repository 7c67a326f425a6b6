SELECT count(*) AS n_rows, count(*) FILTER (@bigint(nb_exemplaires) IS NULL) AS n_bad, n_bad = 0 AS ok
FROM trimmed_holdings
