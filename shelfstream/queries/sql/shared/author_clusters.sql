-- DuckDB's levenshtein counts bytes, so it only narrows the pairs; the edit is then found by code point.
WITH RECURSIVE spellings AS (
    SELECT auteur, count(*) AS n_holdings, replace(lower(auteur), ',', ' ') AS spaced,
           coalesce(array_to_string(list_sort(@words(spaced)), ' '), '') AS form
    FROM trimmed_holdings
    WHERE auteur <> ''
    GROUP BY auteur
), close_pairs AS MATERIALIZED (
    SELECT a.auteur, b.auteur AS other, a.form AS x, b.form AS y
    FROM spellings a JOIN spellings b ON levenshtein(a.form, b.form) <= 4
), links AS (
    SELECT DISTINCT auteur, other
    FROM close_pairs, unnest(range(length(x) + 1)) AS edit(i)
    WHERE left(x, i) = left(y, i)
      AND (x[i + 2:] = y[i + 2:] OR x[i + 1:] = y[i + 2:] OR x[i + 2:] = y[i + 1:])
), reached AS (
    SELECT auteur, auteur AS other FROM spellings
    UNION
    SELECT r.auteur, l.other FROM reached r JOIN links l ON r.other = l.auteur
)
SELECT s.auteur, s.n_holdings, first(o.auteur ORDER BY o.n_holdings DESC, o.auteur) AS canonical,
       count(*) AS n_spellings
FROM spellings s JOIN reached r ON r.auteur = s.auteur JOIN spellings o ON o.auteur = r.other
GROUP BY ALL
