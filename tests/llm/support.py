"""Synthetic test documents and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "digest",
    "key",
    "node",
    "row",
    "count",
    "start",
    "least",
    "spans",
    "shard",
    "_slot",
    "_salt",
    "a.b",
)


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate a text of random words, each one to twelve letters long."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return synthetic rows with null, empty, blank and very long texts, null and duplicate ids, and a duplicate row."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, "One"),
        (9004, "ÉCOLE Straße 東京\u00a0都 🙂 \x00 e\u0301"),
        (9005, generate_text(9005, 160_000)),
        (9006, "x" * 30_000),
        (None, None),
        (None, generate_text(9007, 70)),
        (9008, generate_text(9008, 60)),
        (9008, generate_text(9009, 60)),
        (9010, generate_text(9010, 80)),
        (9010, generate_text(9010, 80)),
    ]


def documents(
    spark, rows: Iterable[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns whose names collide with internal ones."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.select(
        "*", *(F.lit(f"extra {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def words_of(text: str | None, *, fold_case: bool = True) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters if ``fold_case`` is set."""
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    return [word.encode().lower().decode() for word in words] if fold_case else words


def jaccard(left: str, right: str, shingle_size: int = 5) -> float:
    """Return the exact Jaccard similarity of two texts' shingle sets."""
    left_shingles, right_shingles = (
        {tuple(w[i : i + shingle_size]) for i in range(len(w) - shingle_size + 1)}
        for w in map(words_of, (left, right))
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def get_min_id(ids: Iterable[int | None]) -> int | None:
    """Return the smallest non-null id, or None if there is none."""
    return min((row_id for row_id in ids if row_id is not None), default=None)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns into a Counter of row tuples, for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns).collect()))
