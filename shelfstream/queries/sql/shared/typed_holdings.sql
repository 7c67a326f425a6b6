SELECT nullif(isbn, '') AS isbn, nullif(auteur, '') AS auteur, nullif(categorie, '') AS categorie,
       year(@date(date_publication))::INTEGER AS annee, @int(nb_exemplaires) AS copies,
       nullif(bibliotheque, '') AS bibliotheque
FROM catalogue
