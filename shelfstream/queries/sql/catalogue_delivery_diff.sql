WITH stored AS (
    SELECT isbn, bibliotheque, sum(nb_exemplaires)::BIGINT AS old_copies FROM clean_holdings GROUP BY ALL
), delivered AS (
    SELECT isbn, bibliotheque, sum(nb_exemplaires)::BIGINT AS new_copies FROM delivered_holdings GROUP BY ALL
)
SELECT isbn, bibliotheque,
       IF(old_copies IS NULL, 'added', IF(new_copies IS NULL, 'removed', 'recounted')) AS change,
       old_copies, new_copies
FROM stored FULL JOIN delivered USING (isbn, bibliotheque)
WHERE old_copies IS DISTINCT FROM new_copies
