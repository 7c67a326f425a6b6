SELECT b.isbn, categorie, stock_initial AS copies, count(q) AS n_loans, coalesce(sum(q), 0)::BIGINT AS copies_lent,
       max(logged_at) AS last_loan_at, IF(copies > 0, copies_lent / copies, NULL) AS turnover
FROM books b LEFT JOIN moves m ON m.isbn = b.isbn AND action = 'pret'
GROUP BY b.isbn, categorie, stock_initial
