SELECT date_trunc('hour', event_ts) AS hour_start, categorie,
       count(*) FILTER (action = 'pret') AS n_loans, count(*) FILTER (action = 'retour') AS n_returns,
       sum(IF(action = 'pret', greatest(quantite, 1), 0))::BIGINT AS copies_out,
       sum(IF(action = 'retour', greatest(quantite, 1), 0))::BIGINT AS copies_in
FROM movements LEFT JOIN books USING (isbn)
WHERE action IN ('pret', 'retour') AND event_ts IS NOT NULL
GROUP BY ALL
