"""Small synthetic corpora and reference text-processing helpers."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import create_df

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "ré", "vo", "zu", "ß")


def documents(spark, rows: Iterable) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def with_extra_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add ``columns`` and several columns that collide with operators' internal names, all set to ``x``."""
    extra_columns = dict.fromkeys(
        [*columns, "row", "key", "text_hash", "group", "odd.name"]
    )
    return df.select("*", *(F.lit("x").alias(name) for name in extra_columns))


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def min_node_per_component(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
