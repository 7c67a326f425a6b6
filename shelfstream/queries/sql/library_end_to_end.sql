WITH RECURSIVE counted AS (
    SELECT isbn, sum(nb_exemplaires)::BIGINT AS copies FROM typed_records GROUP BY isbn
), steps AS (
    SELECT isbn, 0::BIGINT AS turn, coalesce(copies, 0) AS stock
    FROM delivered_books LEFT JOIN counted USING (isbn)
    UNION ALL
    SELECT e.isbn, e.turn,
           CASE action WHEN 'pret' THEN greatest(stock - q, 0) WHEN 'retour' THEN stock + q ELSE stock END
    FROM steps s JOIN topic_events e ON e.isbn = s.isbn AND e.turn = s.turn + 1
)
SELECT isbn, titre, auteur, categorie, date_publication, stock_initial, stock AS stock_actuel,
       stock > 0 AS disponible
FROM delivered_books JOIN steps USING (isbn)
QUALIFY turn = max(turn) OVER (PARTITION BY isbn)
