"""Helpers for building small synthetic corpora and computing reference results."""

import random
import re

import duckdb

from shelfstream.sources.tables import get_table_path
from tests.support import table

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS",
    "a b c d",
    "\n\na b c d e\n",
]
EDGE_CASE_TEXTS += ["É é\xa0x \x1c\x85 😂 İ\x00"]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def prose(seed, n_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"{rng.randrange(vocab_size):x}w" for _ in range(n_words))


def make_docs(spark, texts):
    return table(spark, DOCS_SCHEMA, list(enumerate(texts)))


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    components = {}
    for root in sorted(nodes):
        stack = [] if root in components else [root]
        components.setdefault(root, root)
        while stack:
            node = stack.pop()
            neighbors = [
                other
                for other in nodes
                if other not in components and has_edge(node, other)
            ]
            components |= dict.fromkeys(neighbors, root)
            stack += neighbors
    return components


def run_duckdb_query(query, corpus_dir):
    """Run a DuckDB query against the corpus's pages table and return the rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(get_table_path(corpus_dir, "pages")).create_view(
            "pages"
        )
        return connection.sql(query).fetchall()
