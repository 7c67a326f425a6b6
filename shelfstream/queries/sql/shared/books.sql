SELECT isbn, titre, auteur, categorie, date_publication,
       (sum(nb_exemplaires) OVER book)::BIGINT AS stock_initial, count(*) OVER book AS n_holdings,
       row_seq AS first_seq
FROM clean_holdings
WINDOW book AS (PARTITION BY isbn)
QUALIFY row_seq = min(row_seq) OVER book
