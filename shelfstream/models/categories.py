"""Predict a book's category from its title and author using naive Bayes.

The model is a table keyed by token and joined to the books, so the vocabulary can scale with the
catalogue: there is no fixed-size feature hashing, and nothing is collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.text import name_form
from shelfstream.operators.skew import salted_join
from shelfstream.scratch import materialize

# Selects the books held out from training for evaluation.
HOLDOUT_CONDITION = "endswith(isbn, '0') OR endswith(isbn, '5')"

# Pseudo-count of books added to each token, distributed across categories in proportion to their priors.
_SMOOTHING = 2.0


def _tokens(books: DataFrame) -> DataFrame:
    title_words = F.array_distinct(
        F.regexp_extract_all(F.lower("titre"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    author = F.concat(F.lit("by "), F.nullif(name_form("auteur"), F.lit("")))
    tokens = F.array_compact(F.array_append(title_words, author))
    return books.select("isbn", "categorie", F.explode(tokens).alias("token"))


def classify(training: DataFrame, books: DataFrame) -> DataFrame:
    """Fit on `training` and add a `predicted` category to `books`. It is null only if `training` is empty.

    A token raises the score of the categories it occurs in and leaves the others at their prior,
    so only those categories and the majority class need to be scored.
    """
    priors = materialize(
        training.groupBy("categorie")
        .count()
        .select(
            "categorie",
            (F.col("count") / training.selectExpr("count(*)").scalar()).alias("prior"),
        )
    )
    token_counts = materialize(_tokens(training).groupBy("token", "categorie").count())
    token_weights = salted_join(
        token_counts, priors, ["categorie"], "inner"
    ).selectExpr(
        "token",
        "categorie",
        "prior",
        f"log1p(count / ({_SMOOTHING} * prior)) AS weight",
    )
    top_categories = (
        salted_join(_tokens(books).drop("categorie"), token_weights, ["token"], "inner")
        .groupBy("isbn", "categorie", "prior")
        # Sum as decimals so that tie-breaking does not depend on row order.
        .agg(F.expr("ln(prior) + sum(CAST(weight AS DECIMAL(12, 9))) AS score"))
        .groupBy("isbn")
        .agg(F.expr("max(struct(score, categorie)) AS best"))
    )
    return (
        books.join(top_categories, "isbn", "left")
        .withColumn(
            "commonest",
            priors.selectExpr("max(struct(ln(prior) AS score, categorie))").scalar(),
        )
        .selectExpr(*books.columns, "greatest(best, commonest).categorie AS predicted")
    )


def predict_categories(
    books: DataFrame, holdout_condition: str = HOLDOUT_CONDITION
) -> DataFrame:
    """Predict categories for books that have none or match the SQL `holdout_condition`, training on the rest."""
    books = materialize(
        books.selectExpr(
            "isbn", "titre", "auteur", "nullif(categorie, '') AS categorie"
        )
    )
    predict_condition = f"categorie IS NULL OR ({holdout_condition})"
    predictions = classify(
        books.filter(f"NOT ({predict_condition})"), books.filter(predict_condition)
    )
    return predictions.selectExpr("isbn", "categorie", "predicted")
