SELECT row_seq, @trim(isbn) AS isbn, @trim(titre) AS titre, @trim(auteur) AS auteur,
       @trim(categorie) AS categorie, @trim(date_publication) AS date_publication,
       @trim(nb_exemplaires) AS nb_exemplaires, @trim(bibliotheque) AS bibliotheque
FROM catalogue
