WITH sides AS (
    SELECT isbn, total, coalesce(o.stock_initial, 0) AS owned, coalesce(o.stock_actuel, 0) AS on_shelf,
           CASE WHEN o.isbn IS NULL THEN 'inserted' WHEN total IS NULL THEN 'orphan'
                WHEN total = owned THEN 'unchanged' ELSE 'adjusted' END AS change
    FROM opening_stock o FULL JOIN (SELECT isbn, stock_initial AS total FROM books WHERE isbn <> '') USING (isbn)
)
SELECT isbn, coalesce(total, owned) AS stock_initial,
       CASE change WHEN 'inserted' THEN total WHEN 'adjusted' THEN greatest(on_shelf + total - owned, 0)
                   ELSE on_shelf END AS stock_actuel,
       change
FROM sides
