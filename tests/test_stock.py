import random

from shelfstream import schemas
from shelfstream.operators import strict_stock
from shelfstream.operators.stock import (
    apply_summaries,
    merge_summaries,
    build_ledger,
    replay,
    summarize_movements,
)
from shelfstream.operators.strict_stock import replay_strict
from tests.support import assert_same_rows, table, collect_tuples

LOG_SCHEMA = "seq bigint, isbn string, action string, quantite bigint"

# One book per case: (opening stock, movements, expected stock after each movement).
CASES = {
    "floor at each loan": (1, [("pret", 1), ("pret", 1), ("retour", 1)], [0, 0, 1]),
    "same movements in another order": (
        1,
        [("retour", 1), ("pret", 1), ("pret", 1)],
        [2, 1, 0],
    ),
    "overdraft is forgotten": (3, [("pret", 10), ("retour", 2)], [0, 2]),
    "no ceiling": (2, [("retour", 5)], [7]),
    "unusable quantities count as one": (
        5,
        [("pret", None), ("pret", 0), ("retour", -4)],
        [4, 3, 4],
    ),
    "actions match exactly": (2, [("PRET", 1), ("prêt", 1), (None, 1)], [2, 2, 2]),
    "only a loan floors a negative stock": (
        -3,
        [("retour", 1), ("autre", 1), ("pret", 1)],
        [-2, -2, 0],
    ),
    "no opening count": (None, [("pret", 1), ("retour", 1)], [0, 1]),
}


def make_movement_log(spark, movements):
    return table(
        spark, LOG_SCHEMA, [(seq, *movement) for seq, movement in enumerate(movements)]
    )


def test_build_ledger_applies_stock_rules(spark, either_layout):
    opening_df = table(
        spark,
        schemas.STOCK_SCHEMA,
        [(isbn, 9, opening_stock) for isbn, (opening_stock, _, _) in CASES.items()],
    )
    log_df = make_movement_log(
        spark,
        [
            (isbn, *movement)
            for isbn, (_, movements, _) in CASES.items()
            for movement in movements
        ],
    )
    expected = [
        (isbn, stock)
        for isbn, (_, _, stock_levels) in CASES.items()
        for stock in stock_levels
    ]
    assert [
        row[1:]
        for row in collect_tuples(
            build_ledger(opening_df, log_df), "seq", "isbn", "stock_actuel"
        )
    ] == expected


def test_replay_inserts_unknown_books_and_preserves_books_without_movements(spark):
    opening_df = table(spark, schemas.STOCK_SCHEMA, [("untouched", 4, 3)])
    log_df = make_movement_log(spark, [("new", "PRET", 1), (None, "pret", 1)])
    assert collect_tuples(replay(opening_df, log_df)) == [
        ("new", 0, 0, True),
        ("untouched", 4, 3, False),
    ]


def test_summary_matches_sequential_replay_for_any_opening_stock(spark, split_hot_keys):
    rng = random.Random(0)
    movements = [
        ("a", rng.choice(["pret", "retour", "autre"]), rng.randrange(1, 6))
        for _ in range(400)
    ]
    expected = []
    for opening_stock in range(-20, 80):
        stock = opening_stock
        for _, action, quantity in movements:
            stock = {"pret": max(stock - quantity, 0), "retour": stock + quantity}.get(
                action, stock
            )
        expected.append((opening_stock, stock))
    opening_df = table(
        spark,
        schemas.STOCK_SCHEMA,
        [("a", 0, opening_stock) for opening_stock, _ in expected],
    )
    result_df = apply_summaries(
        opening_df, summarize_movements(make_movement_log(spark, movements))
    )
    assert collect_tuples(result_df, "stock_before", "stock_actuel") == expected

    log_df = make_movement_log(spark, movements)
    partial_summaries_df = summarize_movements(log_df.filter("seq >= 150")).unionByName(
        summarize_movements(log_df.filter("seq < 150"))
    )
    assert collect_tuples(merge_summaries(partial_summaries_df)) == collect_tuples(
        summarize_movements(log_df)
    )


def test_replay_does_not_overflow_on_max_bigint_quantities(spark):
    max_bigint = 2**63 - 1
    movements = (
        [("a", "pret", max_bigint)] * 3
        + [("a", "retour", 2)]
        + [("b", "retour", max_bigint)] * 2
    )
    result_df = replay(
        table(spark, schemas.STOCK_SCHEMA, []), make_movement_log(spark, movements)
    )
    assert collect_tuples(result_df, "isbn", "stock_actuel") == [
        ("a", 2),
        ("b", max_bigint),
    ]


def test_strict_replay_is_exact_when_speculative_replays_do_not_converge(
    spark, either_layout
):
    # Loans of two preserve parity, so odd and even stocks never converge and speculative start values keep missing.
    rng = random.Random(1)
    movements = [
        ("a", *rng.choice([("pret", 2)] * 9 + [("retour", 2)] * 6 + [("retour", 1)]))
        for _ in range(400)
    ]
    stock, n_granted, n_refused = 3, 0, 0
    for _, action, quantity in movements:
        if action == "retour":
            stock += quantity
        elif stock >= quantity:
            stock, n_granted = stock - quantity, n_granted + 1
        else:
            n_refused += 1
    result_df = replay_strict(
        table(spark, schemas.STOCK_SCHEMA, [("a", 3, 3)]),
        make_movement_log(spark, movements),
    )
    assert_same_rows(result_df, [("a", stock, n_granted, n_refused, 2 * n_refused)])


def test_sequential_replay_skips_closed_form_books_and_starts_at_first_refusal(
    spark, monkeypatch
):
    replayed_seqs = []
    original_walk = strict_stock._walk
    monkeypatch.setattr(
        strict_stock,
        "_walk",
        lambda groups: replayed_seqs.extend(collect_tuples(groups.rows, "seq"))
        or original_walk(groups),
    )
    movements = [
        ("covered", "pret", 2),
        ("singles", "pret", 2),
        ("singles", "pret", 1),
        ("singles", "retour", 3),
    ]
    movements += [("hard", "pret", 1), ("hard", "pret", 2), ("hard", "pret", 1)]
    opening_df = table(
        spark,
        schemas.STOCK_SCHEMA,
        [(isbn, 2, 2) for isbn in ("covered", "singles", "hard")],
    )
    result = collect_tuples(
        replay_strict(opening_df, make_movement_log(spark, movements))
    )
    assert result == [
        ("covered", 0, 1, 0, 0),
        ("hard", 0, 2, 1, 2),
        ("singles", 3, 1, 1, 1),
    ]
    assert replayed_seqs == [(5,), (6,)]
