SELECT isbn, sum(copies)::BIGINT AS stock_initial, sum(copies)::BIGINT AS stock_actuel
FROM typed_holdings
WHERE isbn IS NOT NULL
GROUP BY isbn
