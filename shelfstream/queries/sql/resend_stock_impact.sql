WITH RECURSIVE turns AS MATERIALIZED (
    SELECT isbn, delta, row_number() OVER (PARTITION BY isbn ORDER BY seq) AS step
    FROM moves SEMI JOIN first_sendings USING (seq)
), steps AS (
    SELECT isbn, stock_actuel AS stock, 0::BIGINT AS step FROM start_stock
    UNION ALL
    SELECT t.isbn, IF(delta < 0, greatest(stock + delta, 0), stock + delta), t.step
    FROM steps s JOIN turns t ON t.isbn = s.isbn AND t.step = s.step + 1
)
SELECT isbn, stock_actuel, arg_max(stock, step) AS without_resends, stock_actuel - without_resends AS drift
FROM steps JOIN final_stock USING (isbn)
GROUP BY isbn, stock_actuel
HAVING drift <> 0
