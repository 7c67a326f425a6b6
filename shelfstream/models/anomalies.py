"""Detect anomalous borrowing per login and day, against baselines estimated from the log.

Each signal is a count per login and day. The `movements` count is compared with the login's other
days, so a class set borrowed every week is not flagged. The other signals are compared with the global
rate per movement, so a consistently faulty client is still flagged. The score is the Poisson deviance
residual of the count, expressed in standard deviations using the signal's observed dispersion.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.loans import copy_spans, loan_outcomes, reader_movements
from shelfstream.operators.stock import first_sendings, build_stock_history
from shelfstream.operators.stock_audit import flag_stock_violations
from shelfstream.scratch import materialize, release_scratch_tables

SIGNALS = (
    "movements",
    "resends",
    "unknown_actions",
    "bulk_movements",
    "overdrafts",
    "excess_returns",
    "lost_loans",
)

# Each login's baseline is smoothed with a prior equivalent to this many days of average activity.
_PRIOR_DAYS = 3


def find_anomalies(
    opening_stock: DataFrame, movements: DataFrame, min_score: float = 4.0
) -> DataFrame:
    """Return one row per login, day and `signal` where `observed` exceeds `expected` and scores at least `min_score`."""
    daily_counts = _count_daily_signals(opening_stock, movements)
    means = daily_counts.selectExpr(
        f"struct({', '.join(f'avg({signal}) AS {signal}' for signal in SIGNALS)})"
    )
    login_window = "OVER (PARTITION BY login)"
    expected = {
        signal: f"movements * mean.{signal} / mean.movements" for signal in SIGNALS
    } | {
        "movements": f"""(sum(movements) {login_window} - movements + {_PRIOR_DAYS} * mean.movements)
                         / (count(*) {login_window} - 1 + {_PRIOR_DAYS})"""
    }
    counts = materialize(
        daily_counts.withColumn("mean", means.scalar())
        .selectExpr(
            "login",
            "log_date",
            *(
                f"({signal} AS observed, {expected[signal]} AS expected) AS {signal}"
                for signal in SIGNALS
            ),
        )
        .unpivot(["login", "log_date"], None, "signal", "count")
        .selectExpr("login", "log_date", "signal", "count.*")
        .withColumn(
            "deviance",
            F.expr(
                "2 * (IF(observed > 0, observed * ln(observed / expected), 0) - observed + expected)"
            ),
        )
    )
    release_scratch_tables(daily_counts)
    # Safe to broadcast: one row per entry of SIGNALS.
    dispersions = counts.groupBy("signal").agg(
        F.expr("greatest(avg(deviance), 1) AS spread")
    )
    return (
        counts.join(F.broadcast(dispersions), "signal")
        .filter(f"observed > expected AND deviance >= spread * {min_score**2}")
        .selectExpr(
            "login",
            "log_date",
            "signal",
            "observed",
            "expected",
            "sqrt(deviance / spread) AS score",
        )
    )


def _count_daily_signals(opening_stock: DataFrame, movements: DataFrame) -> DataFrame:
    """Count the `SIGNALS` per login and day. A resend counts only towards `resends` and `movements`.

    An excess return matches no open loan of its reader. A lost loan is unreturned and overdue at the end of the log.
    """
    deduplicated = materialize(
        first_sendings(movements, F.expr("count(*) AS n_sendings"))
    )
    log_end = deduplicated.selectExpr("max(logged_at)").scalar()
    signal_dfs = [
        flag_stock_violations(
            build_stock_history(opening_stock, deduplicated).rows
        ).selectExpr(
            *(
                "login",
                "logged_at",
                "n_sendings AS movements",
                "n_sendings - 1 AS resends",
            ),
            *(
                "delta = 0 AS unknown_actions",
                "quantite > 1 AS bulk_movements",
                "is_overdraft AS overdrafts",
            ),
        ),
        copy_spans(deduplicated)
        .rows.filter("high <= low")
        .selectExpr("login", "logged_at", "1 AS excess_returns"),
        loan_outcomes(reader_movements(deduplicated))
        .filter(F.isnull("returned_at") & (F.col("due_at") < log_end))
        .selectExpr("login", "logged_at", "1 AS lost_loans"),
    ]
    events = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), signal_dfs
    )
    totals = (
        F.expr(f"ifnull(sum(bigint({signal})), 0) AS {signal}") for signal in SIGNALS
    )
    daily_counts = materialize(
        events.groupBy("login", F.expr("date(logged_at) AS log_date")).agg(*totals)
    )
    release_scratch_tables(deduplicated)
    return daily_counts
