WITH lent AS (
    SELECT date_trunc('month', event_ts)::DATE AS month_start, categorie, auteur, sum(q)::BIGINT AS copies_lent
    FROM moves JOIN books USING (isbn)
    WHERE action = 'pret' AND event_ts IS NOT NULL AND auteur <> ''
    GROUP BY ALL
)
SELECT month_start, categorie,
       (row_number() OVER (PARTITION BY month_start, categorie ORDER BY copies_lent DESC, auteur))::INTEGER AS rank_no,
       auteur, copies_lent, copies_lent / sum(copies_lent) OVER (PARTITION BY month_start, categorie) AS share
FROM lent
QUALIFY rank_no <= 3
