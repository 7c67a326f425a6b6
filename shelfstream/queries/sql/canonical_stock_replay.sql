WITH RECURSIVE keys AS (
    SELECT isbn, coalesce(canonical, isbn) AS book FROM isbn_forms
), turns AS MATERIALIZED (
    SELECT book, delta, row_number() OVER (PARTITION BY book ORDER BY seq) AS step FROM moves JOIN keys USING (isbn)
), steps AS (
    SELECT book, count(*) AS n_spellings, sum(stock_initial)::BIGINT AS stock_initial,
           sum(stock_actuel)::BIGINT AS stock, 0::BIGINT AS step
    FROM start_stock JOIN keys USING (isbn)
    GROUP BY book
    UNION ALL
    SELECT t.book, n_spellings, stock_initial, IF(delta < 0, greatest(stock + delta, 0), stock + delta), t.step
    FROM steps s JOIN turns t ON t.book = s.book AND t.step = s.step + 1
)
SELECT book AS isbn, n_spellings, stock_initial, arg_max(stock, step) AS stock_actuel FROM steps GROUP BY ALL
