WITH calendar AS (
    SELECT unnest(generate_series(min(logged_at)::DATE, max(logged_at)::DATE, INTERVAL 1 DAY))::DATE AS stock_date
    FROM movements
), closings AS (
    SELECT categorie, stock_date, coalesce(arg_max(l.stock, l.seq), b.stock_actuel) AS closing
    FROM served_books b
    CROSS JOIN calendar
    LEFT JOIN ledger l ON l.isbn = b.isbn AND l.logged_at::DATE <= stock_date
    GROUP BY b.isbn, b.stock_actuel, categorie, stock_date
)
SELECT categorie, stock_date, sum(closing)::BIGINT AS copies_on_shelf, count(*) FILTER (closing > 0) AS n_available
FROM closings
GROUP BY ALL
