"""Forecast daily loans per category as mean demand x weekday factor x recent trend.

Small categories have too few loans to estimate their own weekly seasonality or trend, so both factors
are shrunk towards the library-wide values. The fewer the loans, the stronger the shrinkage.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.schemas import LOAN
from shelfstream.scratch import materialize

# Prior strength: the loan count at which a category's own factor and the library-wide factor have equal weight.
_POOLING_LOANS = 200


def forecast_demand(
    books: DataFrame,
    movements: DataFrame,
    first_day: date,
    n_days: int = 28,
    half_life_days: int = 14,
) -> DataFrame:
    """Return `predicted` and `actual` loans for `n_days` starting at `first_day`, training on the days before it."""
    demand = materialize(
        movements.filter(f"action = '{LOAN}'")
        .groupBy("isbn", F.expr("date(logged_at) AS day"))
        .count()
        .join(books.selectExpr("isbn", "categorie"), "isbn")
        .groupBy("categorie", "day")
        .agg(F.expr("sum(count) AS loans"))
    )
    horizon = f"sequence(DATE'{first_day}', DATE'{first_day + timedelta(n_days - 1)}')"
    return (
        _estimate_weekday_rates(
            demand.filter(f"day < DATE'{first_day}'"),
            first_day - timedelta(1),
            half_life_days,
        )
        .selectExpr(
            "categorie",
            "rate",
            f"explode(filter({horizon}, day -> weekday(day) = weekday)) AS day",
        )
        .join(demand, ["categorie", "day"], "left")
        .selectExpr(
            "categorie",
            "day AS forecast_date",
            "ifnull(loans, 0) AS actual",
            # Approximate the Poisson median, which minimizes the absolute error.
            "double(floor(rate + 1 / 3)) AS predicted",
        )
    )


def _estimate_weekday_rates(
    demand: DataFrame, last_day: date, half_life_days: int
) -> DataFrame:
    """Estimate the daily loan rates `(categorie, weekday, rate)` for the period just after `last_day`."""
    category_window = "OVER (PARTITION BY categorie)"
    weekday_stats = materialize(
        demand.select("categorie")
        .distinct()
        .withColumn("since", demand.selectExpr("min(day)").scalar())
        .selectExpr("categorie", f"explode(sequence(since, DATE'{last_day}')) AS day")
        .join(demand, ["categorie", "day"], "left")
        .fillna(0, "loans")
        .withColumn("mean", F.expr(f"avg(loans) {category_window}"))
        .withColumn(
            "weight",
            F.expr(f"pow(0.5, datediff(DATE'{last_day}', day) / {half_life_days})"),
        )
        .groupBy("categorie", "mean", F.expr("weekday(day) AS weekday"))
        .agg(
            F.expr("sum(loans) AS loans"),
            F.expr("sum(mean) AS flat"),
            F.expr("sum(weight * loans) AS recent_loans"),
            F.expr("sum(weight * mean) AS recent_flat"),
        )
    )
    global_factors = weekday_stats.groupBy("weekday").agg(
        F.expr("(sum(loans) + 1) / (sum(flat) + 1) AS usual_factor")
    )
    # Safe to broadcast: at most seven rows.
    weekday_stats = weekday_stats.join(F.broadcast(global_factors), "weekday")
    global_trend = weekday_stats.selectExpr(
        "sum(recent_loans) / sum(recent_flat * usual_factor)"
    ).scalar()
    prior_strength = _POOLING_LOANS
    return (
        weekday_stats.withColumn(
            "factor",
            F.expr(
                f"(loans + {prior_strength} * usual_factor) / (flat + {prior_strength})"
            ),
        )
        .groupBy("categorie", "mean")
        .agg(
            F.expr("map_from_entries(collect_list((weekday, factor))) AS factors"),
            F.expr("sum(recent_loans) AS observed"),
            F.expr("sum(recent_flat * factor) AS expected"),
        )
        .withColumn(
            "trend",
            (F.col("observed") + global_trend * prior_strength)
            / (F.col("expected") + prior_strength),
        )
        .withColumn("weekday", F.expr("explode(sequence(0, 6))"))
        .selectExpr(
            "categorie", "weekday", "mean * trend * ifnull(factors[weekday], 1) AS rate"
        )
    )
