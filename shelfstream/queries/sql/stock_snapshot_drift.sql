SELECT isbn, IF(saved IS NULL, 'not_saved', IF(replayed IS NULL, 'not_replayed', 'differs')) AS finding,
       replayed, saved, saved - replayed AS drift
FROM (SELECT isbn, stock_actuel AS replayed FROM final_stock)
FULL JOIN (SELECT isbn, coalesce(stock_actuel, 0) AS saved FROM saved_stock) USING (isbn)
WHERE saved IS DISTINCT FROM replayed
