SELECT count(*) AS n_rows,
       count(*) FILTER (date_publication <> '' AND @date(date_publication) IS NULL) AS n_bad, n_bad = 0 AS ok
FROM trimmed_holdings
