from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from leadlink.llm.components import connected_components
from leadlink.llm.near_duplicates import drop_near_duplicates, near_duplicates
from leadlink.llm.queries import near_duplicate_groups
from leadlink.llm.shingles import required_collisions, shingle_sets, minhash_signatures
from tests.helpers import assert_same_rows, create_df, read_arrow_table
from tests.llm.corpora import (
    documents,
    random_words,
    min_node_per_component,
    with_extra_columns,
    words_of,
)


def brute_force_clusters(rows, width):
    shingles = {}
    for doc_id, text in rows:
        words = words_of(text)
        shingles[doc_id] = {
            hash(tuple(words[i : i + width]))
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    def meets_jaccard_threshold(left, right):
        if not left or 100 * min(len(left), len(right)) < 80 * max(
            len(left), len(right)
        ):
            return False
        return 100 * len(left & right) >= 80 * len(left | right)

    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if meets_jaccard_threshold(shingles[a], shingles[b])
    ]
    return [
        (doc, len(shingles[doc]), root, doc == root)
        for doc, root in min_node_per_component(shingles, edges).items()
    ]


def make_near_duplicates(rng: random.Random) -> list[tuple]:
    """Repeatedly copy and mutate documents so that many pairs fall just above or below the similarity threshold."""
    texts = []
    for size in (1, 2, 3, 5, 40, 160):
        variants = [random_words(rng, 70)]
        while len(variants) < size:
            variant = list(rng.choice(variants))
            for word in random_words(rng, rng.randint(0, 5)):
                variant[rng.randrange(len(variant))] = word
            variants.append(variant)
        texts += map(" ".join, variants)
    return list(zip(rng.sample(range(-50, 950), len(texts)), texts, strict=True))


@pytest.mark.parametrize("width, block_members", [(2, 512), (2, 7), (5, 7)])
def test_clusters_match_brute_force_across_block_sizes(spark, width, block_members):
    rows = make_near_duplicates(random.Random(width))
    result_df = near_duplicates(
        documents(spark, rows), width=width, block_members=block_members
    )
    assert_same_rows(result_df, brute_force_clusters(rows, width))


def test_sample_corpus_clusters_match_brute_force(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_arrow_table(medium_dir, "documents").to_pylist()
    ]
    assert_same_rows(
        near_duplicate_groups(spark, medium_dir), brute_force_clusters(rows, 2)
    )


def test_handles_threshold_boundary_and_edge_case_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(60_000))
    changed_suffix_text = " ".join(
        f"{'w' if i < 50_000 else 'v'}{i}" for i in range(60_000)
    )
    rows = [
        (1, "a b c d e"),
        (2, "A  b\tc d e f"),
        (3, "p q r s"),
        (4, "p q r s t"),
        (5, "One"),
        (6, " one\n"),
        (7, None),
        (8, None),
        (9, ""),
        (10, " "),
        (None, "one"),
        (11, "É"),
        (12, "é"),
        (13, long_text),
        (14, long_text + " more"),
        (15, changed_suffix_text),
        (16, "x y"),
        (16, "x y"),
        (17, "p q r s"),
        (17, "x y"),
    ]
    expected = [
        (1, 4, 1),
        (2, 5, 1),
        (3, 3, 3),
        (4, 4, 4),
        (5, 1, 5),
        (6, 1, 5),
        (7, 0, 7),
        (8, 0, 8),
        (9, 0, 9),
        (10, 0, 10),
        (None, 1, None),
        (11, 1, 11),
        (12, 1, 12),
        (13, 59_999, 13),
        (14, 60_000, 13),
        (15, 59_999, 15),
        (16, 1, 3),
        (16, 1, 3),
        (17, 3, 3),
        (17, 1, 3),
    ]
    result_df = near_duplicates(
        with_extra_columns(documents(spark, rows), "id", "kept", "n_shingles"), width=2
    )
    assert_same_rows(result_df, [(*row, row[0] == row[2]) for row in expected])


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (2, "same text"),
        (1, "same text"),
        (1, "same text"),
        (3, None),
        (4, None),
        (None, "same text"),
    ]
    docs = with_extra_columns(documents(spark, rows), "kept")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(1, "x"), (3, "x"), (4, "x"), (None, "x")],
    )


def test_deduplication_keeps_distinct_texts_with_same_id(spark):
    distinct = [
        (1, "first"),
        (1, "second"),
        (3, None),
        (None, "first"),
        (None, "third"),
        (4, "fourth"),
    ]
    rows = [*distinct, *distinct[:-1], (2, "second"), (2, "second")]
    assert_same_rows(drop_near_duplicates(documents(spark, rows)), distinct)


def test_empty_corpus(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_minhash_collisions_follow_binomial_distribution_assumed_by_threshold():
    pairs = [
        " ".join(f"{pair}-{word + shift}" for word in range(90))
        for pair in range(500)
        for shift in (0, 10)
    ]
    signatures = minhash_signatures(shingle_sets(pa.array(pairs), 1), 128)
    collisions = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=0.7)
    assert collisions.std() == pytest.approx(np.sqrt(128 * 0.8 * 0.2), rel=0.12)
    assert collisions.min() >= required_collisions(0.8, 128, 1e-6) == 79


def test_connected_components_on_shuffled_chain_and_star_graph(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [*pairwise(chain), *((900, node) for node in range(400, 1000))]
    result_df = connected_components(
        create_df(
            spark, [*edges, *edges[:5], (None, 5), (2000, None)], "a long, b long"
        )
    )
    expected = min_node_per_component(range(1000), edges)
    assert_same_rows(
        result_df, [(node, root) for node, root in expected.items() if node != root]
    )
