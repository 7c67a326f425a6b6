"""Redrive repairable dead letters through the stock job."""

from pyspark.sql import DataFrame, SparkSession

from shelfstream import schemas
from shelfstream.operators.events import decode, repair_dead_letters
from shelfstream.operators.stock import build_message_ledger
from shelfstream.scratch import materialize, short_lived_scratch
from shelfstream.sources.stored import BatchLog
from shelfstream.streaming.live_stock import apply_messages, get_live_stock_table
from shelfstream.streaming.messages import DEAD_LETTERS_SCHEMA, CommitLog


def redrive(spark: SparkSession, live: str, opening: str) -> DataFrame:
    """Repair and publish new dead letters from the stopped stock job in `live`, and apply them to its stock.

    Returns every dead letter so far, with its repair and the resulting stock. A message key can be used as a
    fallback ISBN if it exists in the `opening` table. Redrive output is stored under `<live>/redrive`.
    """
    dead_letters = BatchLog(spark, f"{live}/dead_letters", DEAD_LETTERS_SCHEMA)
    repairs = BatchLog(spark, f"{live}/redrive/topic", schemas.MESSAGES_SCHEMA)
    unrepaired = BatchLog(spark, f"{live}/redrive/unrepaired", DEAD_LETTERS_SCHEMA)
    ledger = BatchLog(
        spark, f"{live}/redrive/ledger", "seq bigint, stock_actuel bigint"
    )
    stock = get_live_stock_table(spark, live)
    commit_log = CommitLog(spark, live)
    step = commit_log.next_step
    if step in dead_letters.batches:
        raise RuntimeError(
            f"The stock job in {live} is inside a step; let it finish that and stop it"
        )

    with short_lived_scratch(spark):
        processed = repairs.read().select("seq").union(unrepaired.read().select("seq"))
        attempts = materialize(
            repair_dead_letters(
                dead_letters.read().join(processed, "seq", "anti"),
                spark.read.parquet(opening),
            )
        )
        messages = attempts.selectExpr(
            "seq", "repair_key AS msg_key", "repair_value AS msg_value", "logged_at"
        )
        outputs = {
            repairs: messages.filter("msg_key IS NOT NULL"),
            unrepaired: attempts.filter("repair_key IS NULL"),
        }
        for log, df in outputs.items():
            if not df.isEmpty():
                log.append(df, len(log.batches))

        # A ledger batch is valid only once the stock table has committed its step. Reserve the step number first,
        # so the stock job never uses it even if this run fails. An interrupted run's number is reused.
        pending = materialize(
            decode(
                repairs.read().join(ledger.read_batches(stock.upserts), "seq", "anti")
            )
        )
        if not pending.isEmpty():
            if step - 1 in stock.upserts:
                commit_log.close_step(pending.limit(0))
            else:
                step -= 1
            ledger.append(
                build_message_ledger(
                    stock.read(matching=pending.select("isbn")), pending
                ),
                step,
            )
            apply_messages(stock, pending, step, are_repairs=True)

    applied = (
        decode(repairs.read())
        .drop("reason")
        .join(ledger.read_batches(stock.upserts), "seq")
    )
    return (
        dead_letters.read()
        .join(applied, "seq", "left")
        .selectExpr(
            "seq",
            "reason",
            "isbn IS NOT NULL AS repaired",
            "isbn",
            "action",
            "quantite",
            "stock_actuel",
        )
    )
