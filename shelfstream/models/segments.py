"""Segment readers with k-means on the category distribution of their loans."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfstream.operators.loans import reader_loans
from shelfstream.operators.ordered import with_row_number
from shelfstream.operators.skew import salted_join
from shelfstream.scratch import materialize


def segment_readers(
    books: DataFrame, movements: DataFrame, n_segments: int = 8, min_loans: int = 5
) -> DataFrame:
    """Assign a `segment` to each reader with at least `min_loans` loans of categorized books."""
    categorized = books.filter("categorie <> ''").selectExpr("isbn", "categorie")
    loans = salted_join(
        reader_loans(movements).selectExpr("seq", "login", "isbn"),
        categorized,
        ["isbn"],
        "inner",
    )
    counts = materialize(loans.groupBy("login", "categorie").count())
    categories = materialize(counts.select("categorie").distinct())
    indexed = salted_join(
        counts,
        materialize(with_row_number(categories, ["categorie"], "place")),
        ["categorie"],
    )
    # Spark has no SQL function to build a sparse vector, but it can deserialize one from JSON.
    vector_json = f"""to_json(named_struct('shares', named_struct(
        'type', 0, 'size', {categories.count()}, 'indices', mix.index, 'values', transform(mix.count, n -> n / n_loans)
    )))"""
    reader_features = materialize(
        indexed.groupBy("login")
        .agg(
            F.expr("sum(count) AS n_loans"),
            F.expr("sort_array(collect_list((place - 1 AS index, count))) AS mix"),
        )
        .filter(f"n_loans >= {min_loans}")
        .withColumn(
            "features",
            F.from_json(
                F.expr(vector_json), StructType().add("shares", VectorUDT())
            ).shares,
        )
        .drop("mix")
        .sortWithinPartitions("login")
    )
    if reader_features.isEmpty():
        return reader_features.selectExpr("login", "n_loans", "0 AS segment")
    # The block solver fails when there are fewer distinct feature vectors than clusters.
    model = KMeans(
        k=n_segments,
        predictionCol="segment",
        solver="row",
        maxIter=100,
        tol=1e-3,
        seed=0,
    ).fit(reader_features)
    return model.transform(reader_features).select("login", "n_loans", "segment")
