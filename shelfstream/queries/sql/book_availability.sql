SELECT isbn, coalesce(nullif(titre, ''), 'Titre inconnu') AS titre,
       coalesce(nullif(auteur, ''), 'Inconnu') AS auteur, stock_actuel, stock_actuel > 0 AS disponible
FROM served_books
