SELECT *, greatest(coalesce(quantite, 1), 1)::BIGINT AS q,
       CASE action WHEN 'pret' THEN -q WHEN 'retour' THEN q ELSE 0 END AS delta,
       row_number() OVER (PARTITION BY isbn ORDER BY seq) AS turn
FROM movements
WHERE isbn IS NOT NULL
