WITH faults AS (
    SELECT 'duplicate_isbn' AS check_name, count(*) AS n_bad
    FROM (SELECT isbn FROM trimmed_holdings QUALIFY count(*) OVER (PARTITION BY isbn) > 1)
    UNION ALL
    SELECT 'dates', count(*) FROM trimmed_holdings
    WHERE date_publication <> '' AND @date(date_publication) IS NULL
    UNION ALL
    SELECT 'copies', count(*) FROM trimmed_holdings WHERE @bigint(nb_exemplaires) IS NULL
)
SELECT check_name, (SELECT count(*) FROM catalogue) AS n_rows, n_bad, n_bad = 0 AS ok FROM faults
