"""Turning reply trees into training conversations with a loss mask, with built-in functions only."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.operators.skew import salted_join
from shelfstream.scratch import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as `turn_start`, role, `role_end`, text, `turn_end`.

    Where a role or text holds one of these or a `reserved` string, a backslash follows its first
    character, and a backslash is doubled. So no text can forge a turn, and `unescape` restores it.
    """

    turn_start: str = "<s>"
    role_end: str = "<|sep|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|startoftext|>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        endings = tuple(
            control[cut:] for control in self.controls for cut in range(1, len(control))
        )
        if any(
            marker.startswith(endings)
            for marker in (self.turn_start, self.role_end, self.turn_end)
        ):
            raise ValueError(
                "A marker must not begin as a control string ends, or a text could complete one"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(
            text, rf"(?s)\\|(?={'|'.join(map(re.escape, self.controls))}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """The `(role, text)` of each turn of a formatted conversation."""

        def read(turn: Column) -> Column:
            parts = F.split(
                turn, "|".join(map(re.escape, (self.role_end, self.turn_end)))
            )
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return F.transform(
            F.filter(
                F.split(formatted, re.escape(self.turn_start)), lambda _, i: i > 0
            ),
            read,
        )

    def read_loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """All text under the loss mask, unescaped and joined."""
        spans = F.transform(
            loss_spans,
            lambda span: self.unescape(formatted.substr(span.start + 1, span.length)),
        )
        return F.concat_ws("", spans)


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Rows `(conv_id, turn, role, text)` as messages of which each replies to the one before.

    Every row is a turn, also a repeated one. Rows are ordered by `turn`, null last, then by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    filled = turns.selectExpr(
        "conv_id", "turn", "ifnull(role, '') AS role", "ifnull(text, '') AS text"
    )
    return filled.withColumn("message_id", F.row_number().over(order)).selectExpr(
        "conv_id",
        "message_id",
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def select_top_branches(messages: DataFrame, n_branches: int | None = 1) -> DataFrame:
    """The best root-to-leaf paths in messages `(conv_id, message_id, parent_id, role, text, score)`; None for all.

    Gives `(conv_id, branch, branch_score, position, message_id, role, text)`, both counted from 1.
    Branches rank by their mean score, a null score being 0, then by length, then by the least leaf id.
    A message whose parent is null or absent is a root. Messages in or below a cycle are on no path. Of rows
    with one id the least counts, and a null id is an id like any other. Other columns are ignored, no text is
    cut, and an empty table gives an empty one.

    Each self-join doubles how far every message sees towards its root, so depth d takes log d joins, and
    they carry no text. The same jumps, longest first, then reach each ancestor of a chosen leaf exactly once.
    """
    node = F.struct("conv_id", "message_id").alias("node")
    stored = materialize(
        messages.groupBy(node)
        .agg(F.expr("min((parent_id, role, text, score)) AS own"))
        .select("node", "own.*")
    )
    parent = "IF(parent_id IS NULL, NULL, (node.conv_id AS conv_id, parent_id AS message_id))"
    replies = stored.selectExpr(
        "node",
        f"{parent} AS ancestor",
        "1L AS length",
        "ifnull(double(score), 0) AS total",
    )
    rooted, jumps = _compute_root_paths(replies)
    leaves = rooted.join(
        replies.selectExpr("ancestor AS node").distinct(), "node", "anti"
    )
    ranking = Window.partitionBy("node.conv_id").orderBy(
        F.desc("branch_score"), F.desc("length"), "node"
    )
    scored = leaves.withColumn("branch_score", F.expr("total / length"))
    ranked = scored.withColumn("branch", F.row_number().over(ranking))
    chosen = (
        ranked if n_branches is None else ranked.filter(F.col("branch") <= n_branches)
    )
    path = materialize(
        chosen.selectExpr("branch", "branch_score", "node", "length AS position")
    )
    for distance, jump in reversed(jumps.items()):
        higher = (
            path.withColumn("position", F.col("position") - distance)
            .filter("position > 0")
            .join(jump, "node")
        )
        path = path.union(
            materialize(
                higher.selectExpr(
                    "branch", "branch_score", "ancestor AS node", "position"
                )
            )
        )
    return path.join(stored, "node").select(
        "node.conv_id",
        "branch",
        "branch_score",
        "position",
        "node.message_id",
        "role",
        "text",
    )


def format_branches(
    branches: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """`(conv_id, branch, branch_score, text, loss_spans)`: each of `best_branches` as one conversation.

    `loss_spans` holds `(start, length)` in code points from 0 for the text of each turn of a trained role.
    A null role or text is written as an empty one.
    """
    role, body = (
        template.escape(F.coalesce(name, F.lit(""))) for name in ("role", "text")
    )
    turns = branches.withColumn("body", body).withColumn(
        "written",
        F.concat(
            F.lit(template.turn_start),
            role,
            F.lit(template.role_end),
            "body",
            F.lit(template.turn_end),
        ),
    )
    so_far = F.sum(F.length("written")).over(
        Window.partitionBy("conv_id", "branch").orderBy("position")
    )
    start = (so_far - len(template.turn_end) - F.length("body")).cast("int")
    span = F.struct(start.alias("start"), F.length("body").alias("length"))
    return (
        turns.withColumn(
            "span", F.when(F.col("role").isin(*template.trained_roles), span)
        )
        .groupBy("conv_id", "branch", "branch_score")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "written", "span"))).alias(
                "turns"
            )
        )
        .withColumns(
            {
                "text": F.concat_ws("", "turns.written"),
                "loss_spans": F.array_compact("turns.span"),
            }
        )
        .drop("turns")
    )


def _compute_root_paths(replies: DataFrame) -> tuple[DataFrame, dict[int, DataFrame]]:
    """The `length` and `total` score of each message's path to its root, and by distance the `ancestor` that far up.

    A message leaves the joins once it has reached its root. If a pass brings none there, the rest lie on cycles.
    """
    rooted = replies.filter("ancestor IS NULL")
    climbing = replies.filter("ancestor IS NOT NULL")
    jumps, n_before = {}, 0
    while (n_climbing := climbing.count()) not in (0, n_before):
        jumps[2 ** len(jumps)], n_before = (
            climbing.select("node", "ancestor"),
            n_climbing,
        )
        above = rooted.union(climbing).selectExpr(
            "node AS ancestor", "(ancestor, length, total) AS up"
        )
        doubled = materialize(
            salted_join(climbing, above, ["ancestor"]).selectExpr(
                "node",
                "up.ancestor",
                "length + ifnull(up.length, 0) AS length",
                "total + ifnull(up.total, 0) AS total",
            )
        )
        rooted = rooted.union(doubled.filter("ancestor IS NULL"))
        climbing = doubled.filter("ancestor IS NOT NULL")
    return rooted, jumps
