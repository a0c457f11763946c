"""Small test corpora and naive reference implementations of the operators."""

import hashlib
import random
import re
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id size key row draw copies weight score label spans group start found matches ids words "
    "token tiles before digits _route _word _bits _row row_count"
).split()

# Force the query plans used at scale: no broadcast joins and multiple partitions.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12345 !!!",
    "  Two   words\n",
    "naïve\u00a0café\u2003语言 😀 İstanbul ΣΊΣΥΦΟΣ \x00\x01\x1c\x85 \ufeff",
    "x" * 30_000,
    "again " * 3000,
]

EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
    [1.0, float("-inf")],
]


def make_documents_df(spark, texts, clashing=False):
    """Build a documents DataFrame from a list of texts or ``(doc_id, text)`` pairs."""
    pairs = [
        item if isinstance(item, tuple) else (i, item) for i, item in enumerate(texts)
    ]
    docs = create_df(spark, "doc_id bigint, text string", pairs)
    return with_conflicting_columns(docs) if clashing else docs


def with_conflicting_columns(rows):
    extra_cols = [
        name for name in [*CONFLICTING_COLUMNS, "a.b"] if name not in rows.columns
    ]
    return rows.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_cols))


def read_table_rows(folder, name):
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def index_by_id(rows):
    """Map each row's first column, which must be unique, to a tuple of its other columns."""
    collected = rows.collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in collected}
    assert len(rows_by_id) == len(collected)
    return rows_by_id


def make_random_words(seed, count, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(words, seed, num_edits):
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = make_random_words(
            rng.random(), rng.randint(0, 2)
        )
    return words


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force_components(ids, has_edge):
    """Map each ID to ``(minimum ID in its connected component, degree)`` by testing all pairs."""
    neighbors = {node_id: [] for node_id in ids}
    for left, right in combinations(neighbors, 2):
        if has_edge(left, right):
            neighbors[left].append(right)
            neighbors[right].append(left)
    component_ids = {}
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return {
        node_id: (component_ids[node_id], len(neighbors[node_id]))
        for node_id in neighbors
    }
