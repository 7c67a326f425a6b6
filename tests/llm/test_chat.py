import random

import pytest
from pyspark.sql import functions as F

from shelfstream.llm.chat import (
    ChatTemplate,
    select_top_branches,
    format_branches,
    turns_to_messages,
)
from shelfstream.llm.tables import CORPUS_SCHEMAS
from tests.support import table, collect_tuples

MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"


def test_branch_ranking_matches_leaf_to_root_traversal(spark, either_layout):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, n_messages in enumerate([1, 2, 30, 45]):
        parents = {
            n: max(0, rng.choice([n - 1, n - 2, n - 1 if n % 9 else 0]))
            for n in range(n_messages)
        }
        scores = {n: rng.choice([None, 0.0, 1.0]) for n in parents}
        rows += [
            (conv_id, n, parent if n else None, "user", "", scores[n])
            for n, parent in parents.items()
        ]
        paths = [[leaf] for leaf in parents.keys() - {parents[n] for n in parents if n}]
        for path in paths:
            while path[0]:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(scores[n] or 0 for n in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (conv_id, rank, *step)
            for rank, path in enumerate(paths, 1)
            for step in enumerate(path, 1)
        ]
    branches_df = select_top_branches(table(spark, MESSAGES_SCHEMA, rows), None)
    assert (
        collect_tuples(branches_df, "conv_id", "branch", "position", "message_id")
        == expected
    )


def test_treats_orphans_as_roots_and_handles_cycles_duplicates_and_column_conflicts(
    spark,
):
    rows = [(None, 1, 99, "user", "q", None, "x")]
    rows += [(None, 2, 1, "assistant", "poor", 1.0), (None, None, 1, None, None, 2.0)]
    rows += [
        rows[0],
        (7, 1, 2, "user", "loop"),
        (7, 2, 1, "user", "loop"),
        (7, 3, 2, "user", "below"),
    ]
    formatted_df = format_branches(
        select_top_branches(table(spark, f"{MESSAGES_SCHEMA}, position string", rows))
    )
    assert collect_tuples(formatted_df) == [
        (None, 1, 1.0, "<s>user<|sep|>q</s><s><|sep|></s>", [])
    ]
    assert format_branches(
        select_top_branches(table(spark, MESSAGES_SCHEMA, []))
    ).isEmpty()


def test_turns_and_loss_mask_round_trip(spark):
    rng, template = random.Random(1), ChatTemplate()
    fragments = [*template.controls, "\\", "\\\\", "<", "</s", "\n", "$1", "😂", "a "]
    roles = ["user", "assistant", "assistant", "</s>", None]
    turns = [
        (n % 20, n, rng.choice(roles), "".join(rng.choices(fragments, k=n % 9)))
        for n in range(160)
    ]
    turns += [
        (0, 900, "assistant", None),
        (1, 900, "assistant", "é<s>" * 100_000),
        (1, 900, "user", "tie"),
    ]
    turns += [(2, 900, "assistant", "twice")] * 2 + [(2, None, "user", "last")]
    messages_df = turns_to_messages(
        table(spark, CORPUS_SCHEMAS["conversations"], turns[::-1])
    )
    parsed_df = format_branches(select_top_branches(messages_df), template).select(
        "conv_id",
        "text",
        template.read_turns(F.col("text")),
        template.read_loss_text(F.col("text"), F.col("loss_spans")),
    )
    rows = parsed_df.collect()
    assert len(rows) == 20
    for conv_id, formatted, parsed_turns, loss_text in rows:
        expected_turns = [
            (role or "", text or "")
            for turn_conv_id, _, role, text in turns
            if turn_conv_id == conv_id
        ]
        assert list(map(tuple, parsed_turns)) == expected_turns
        assert loss_text == "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        assert (
            formatted.count("</s>") == len(expected_turns) and "[INST]" not in formatted
        )


@pytest.mark.parametrize("marker", ["#", "###", "<\\e>"])
def test_rejects_unparseable_template(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=marker)
