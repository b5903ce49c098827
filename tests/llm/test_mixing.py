from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from leadlink.llm.mixing import assign_cyclic_weights, mix_sources
from leadlink.llm.queries import build_training_mix
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpora import with_extra_columns

SCHEMA = "doc_id long, text string, source string"


def weights(spark, rows):
    return create_df(spark, rows, "source string, weight double")


def redistributed_targets(sizes: dict, source_weights: dict) -> dict:
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in source_weights.items() if source not in capped
        )
        targets = {
            source: remaining * source_weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in targets
                if targets[source] > 2 * sizes[source]
            }
        ):
            return targets | capped
        capped |= newly_capped


def test_source_totals_are_within_one_document_of_redistributed_targets(spark):
    rng = random.Random(7)
    source_weights = {"B": 5, "a": 2, "b": 1, "hot": 5, "é": 2, None: 1}
    sources = rng.choices(list(source_weights), [1, 3, 8, 14, 8, 6], k=1500)
    rows = [
        (doc_id, "w " * rng.randint(0, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    usage = build_training_mix(create_df(spark, rows, SCHEMA)).usage().collect()

    assert sorted((row.doc_id, row.size) for row in usage) == [
        (doc_id, len(text) // 2) for doc_id, text, _ in rows
    ]
    by_source = defaultdict(list)
    for row in usage:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in redistributed_targets(sizes, source_weights).items():
        source_rows = by_source[source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) < 40
        epochs = target / sizes[source]
        assert {row.taken / row.size for row in source_rows if row.size} <= {
            epochs // 1,
            -(-epochs // 1),
        }
    assert 0 <= 1.5 * sum(sizes.values()) - sum(row.taken for row in usage) < 40

    assert_same_rows(
        build_training_mix(create_df(spark, rows[::-1], SCHEMA).repartition(3)).usage(),
        usage,
    )


def test_sources_are_interleaved_in_target_proportions(spark):
    docs = create_df(
        spark, [(doc_id, "one two", "ab"[doc_id % 2]) for doc_id in range(800)], SCHEMA
    )
    mix = mix_sources(docs, weights(spark, [("a", 3.0), ("b", 1.0)]), budget_share=0.5)
    ordered = mix.apply(docs, "offset").orderBy("offset").collect()
    assert [row.offset for row in ordered] == list(range(0, 800, 2))
    assert "".join(row.source for row in ordered) == "aaab" * 100
    assert [row.doc_id for row in ordered[::4]] != sorted(
        row.doc_id for row in ordered[::4]
    )


def test_order_matches_weighted_fair_queuing(spark):
    rng = random.Random(3)
    weights_df = weights(spark, [("hot", 3.0), ("cold", 1.0)])
    rows = [
        (doc_id, "w " * rng.randint(1, 9), "hot" if doc_id % 5 else "cold")
        for doc_id in range(900)
    ]
    mix = mix_sources(
        create_df(spark, rows, SCHEMA),
        weights_df,
        budget_share=1.5,
        max_epochs=3,
        seed=5,
    )
    exploded_df = mix.rows.withColumn(
        "epoch", F.explode(F.lit([1, 2, 3]).cast("array<long>"))
    )

    source_totals, queue = Counter(), []
    for row in exploded_df.orderBy(
        "epoch", F.xxhash64(F.lit(5), "epoch", "key")
    ).collect():
        if source_totals[source := row.key.source] < row.target:
            source_totals[source] += row.size
            queue.append(
                (source_totals[source] / row.target, source, row.key.doc_id, row.size)
            )
    budget = 1.5 * sum(row.size for row in mix.rows.collect())
    running_total = 0
    expected = []
    for *_, doc_id, size in sorted(queue):
        if (running_total := running_total + size) <= budget:
            expected.append((doc_id, running_total - size))
    assert_same_rows(mix.stream.select("key.doc_id", "mix_offset"), expected)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "c", None),
        (2, None, "s"),
        (3, " ", "blank"),
    ]
    rows += [(4, "d", "unlisted"), (5, "e", "zero"), (6, "long " * 300_000, "s")]
    docs = with_extra_columns(
        create_df(spark, rows, SCHEMA), "size", "target", "doc", "mix_offset"
    )
    weights_df = weights(
        spark,
        [
            ("s", 1.0),
            ("s", 1.0),
            (None, 1.0),
            ("blank", 1.0),
            ("zero", 0.0),
            ("absent", 9.0),
        ],
    )
    mix = mix_sources(docs, weights_df, budget_share=5, max_epochs=2)
    expected = [(1, 4), (1, 4), (None, 2), (2, 0), (3, 0), (4, 0), (5, 0), (6, 600_000)]
    assert_same_rows(mix.usage().select("doc_id", "taken"), expected)
    assert mix.apply(docs).columns == docs.columns
    assert Counter(row.doc_id for row in mix.apply(docs).collect()) == {
        1: 4,
        None: 2,
        6: 2,
    }


def test_empty_corpus(spark):
    docs = create_df(spark, [], SCHEMA)
    mix = mix_sources(docs, assign_cyclic_weights(docs, [1]))
    assert mix.usage().count() == mix.apply(docs).count() == 0
