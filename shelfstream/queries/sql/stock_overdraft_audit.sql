SELECT isbn, count(*) FILTER (action = 'pret') AS n_overdrafts,
       sum(IF(action = 'pret', q - stock_before, 0))::BIGINT AS copies_forgotten,
       count(*) FILTER (action = 'retour') AS n_excess_returns, min(seq) AS first_seq
FROM ledger JOIN start_stock USING (isbn)
WHERE (action = 'pret' AND q > stock_before) OR (action = 'retour' AND stock > stock_initial)
GROUP BY isbn
