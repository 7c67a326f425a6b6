WITH RECURSIVE by_month AS MATERIALIZED (
    SELECT isbn, delta, date_trunc('month', logged_at)::DATE AS month_start,
           row_number() OVER (PARTITION BY isbn ORDER BY month_start, seq) AS step
    FROM moves
), steps AS (
    SELECT isbn, 0::BIGINT AS step, stock_actuel AS earlier, stock_actuel AS stock FROM start_stock
    UNION ALL
    SELECT m.isbn, m.step, stock, IF(delta < 0, greatest(stock + delta, 0), stock + delta)
    FROM steps s JOIN by_month m ON m.isbn = s.isbn AND m.step = s.step + 1
)
SELECT month_start, isbn, count(*) AS n_movements, arg_min(earlier, step) AS stock_before,
       arg_max(stock, step) AS stock_after
FROM by_month JOIN steps USING (isbn, step)
GROUP BY ALL
