WITH RECURSIVE labelled AS (
    SELECT DISTINCT isbn, lower(array_to_string(@words(titre), ' ')) AS title,
           lower(array_to_string(@words(auteur), ' ')) AS author
    FROM trimmed_holdings
    WHERE regexp_matches(isbn, '[0-9]')
), links AS (
    SELECT DISTINCT a.isbn, b.isbn AS other
    FROM labelled a JOIN labelled b USING (title, author)
    WHERE title <> '' AND author <> ''
), reached AS (
    SELECT isbn, isbn AS other FROM labelled
    UNION
    SELECT r.isbn, l.other FROM reached r JOIN links l ON r.other = l.isbn
)
SELECT isbn, min(other) AS work_isbn, count(*) AS n_isbns FROM reached GROUP BY isbn
