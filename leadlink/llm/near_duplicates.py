"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each set is indexed under every (coordinate, value) pair of its signature.
3. Prefix filtering: two signatures that collide in T of K coordinates share one of their K - T + 1
   shortest posting lists, so only these prefixes are joined. Long lists, such as those caused by
   boilerplate, are skipped, and their collisions are counted by comparing the signatures directly.
4. Pairs with at least T collisions are grouped into connected components, whose members are then
   verified on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlink.llm.batches import (
    with_arrow_columns,
    as_binary,
    as_lists,
    sizes_to_offsets,
    to_byte_buffer,
    ranges,
    run_offsets,
)
from leadlink.llm.components import connected_components
from leadlink.llm.group_links import link_groups
from leadlink.llm.shingles import required_collisions, shingle_sets, minhash_signatures
from leadlink.operators.skew import broadcast_join_if_small, lookup
from leadlink.session import configured, materialize, release_materialized

# For block sizing, a set counts as one member, plus one more per this many shingles.
_SHINGLES_PER_MEMBER = 1024
# Every step materializes its output, so its shuffle files can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    similarity: float = 0.8,
    coordinates: int = 128,
    miss_rate: float = 1e-6,
    block_members: int = 512,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    Documents are linked if the Jaccard similarity of their sets of ``width``-word shingles is at
    least ``similarity``. ``component_id`` is the smallest id in the connected component, and that
    document is kept. Every link is verified on the full sets of 64-bit shingle hashes. The collision
    threshold has a false negative rate of at most ``miss_rate`` at exactly ``similarity``, and lower
    above it. ``block_members`` limits the size of each comparison block and does not affect the result.

    A text shorter than ``width`` words forms a single shingle, and long texts are not truncated. Rows
    with null text, no words or a null ``doc_id`` are left unlinked and kept. Rows with the same
    ``doc_id`` share a component. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    with configured(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        texts = docs.select(
            F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")
        )
        doc_mapping, distinct_sets = _deduplicate_shingle_sets(
            texts, width, coordinates
        )
        min_collisions = required_collisions(similarity, coordinates, miss_rate)
        candidates = _find_candidate_groups(
            distinct_sets, coordinates, min_collisions, block_members
        )
        verified_links = _verify_candidates(
            texts, candidates, width, similarity, block_members
        )
        release_materialized(distinct_sets, candidates)
        components = connected_components(
            verified_links.union(doc_mapping.select("doc_id", "representative"))
        )
    component = F.coalesce("component", "doc_id")
    return doc_mapping.join(
        components, F.col("doc_id") == F.col("node"), "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicates`` keeps, with all columns, deduplicated by id and text.

    Only rows with a null or non-unique id are shuffled for this exact deduplication.
    """
    id_counts = (
        near_duplicates(docs, **options)
        .groupBy("doc_id", "kept")
        .agg(F.count("*").alias("n_rows"))
    )
    flagged_ids = materialize(
        id_counts.filter("NOT kept OR n_rows > 1").drop("n_rows"), "dropped_or_repeated"
    )
    duplicate_ids = materialize(flagged_ids.filter("kept").select("doc_id"), "repeated")
    keyed = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    unique_rows = broadcast_join_if_small(
        keyed.filter("doc_id IS NOT NULL"),
        flagged_ids.select("doc_id"),
        ["doc_id"],
        "left_anti",
    )
    rows_to_dedupe = broadcast_join_if_small(
        keyed, duplicate_ids, ["doc_id"], "left_semi"
    ).union(keyed.filter("doc_id IS NULL"))
    return unique_rows.union(
        rows_to_dedupe.dropDuplicates(["doc_id", "text_hash"])
    ).select("row.*")


def _deduplicate_shingle_sets(
    texts: DataFrame, width: int, coordinates: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row mapped to the smallest id with the same shingle set, and the distinct sets with their signatures."""

    def compute_sketches(chunk: pa.Array) -> dict:
        sets = shingle_sets(chunk, width)
        signatures = minhash_signatures(sets, coordinates).ravel()
        offsets = np.arange(len(sets) + 1) * coordinates
        return {
            "n_shingles": list(map(len, sets)),
            "fingerprint": list(map(xxhash.xxh3_128_digest, sets)),
            "signature": as_lists(signatures, offsets),
            # One byte per value is enough for candidate filtering, since truncation can only overcount collisions.
            "payload": as_binary(signatures.astype(np.uint8), offsets),
        }

    schema = "n_shingles long, fingerprint binary, signature array<int>, payload binary"
    sketches = materialize(
        with_arrow_columns(texts, compute_sketches, schema, "text").drop("text"),
        "sketches",
    )
    representatives = (
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min_by(
                F.struct("doc_id", "text_hash", "signature", "payload"), "doc_id"
            ).alias("first")
        )
    )
    distinct_sets = materialize(
        representatives.select(
            F.monotonically_increasing_id().alias("id"), "fingerprint", "first.*"
        ),
        "sets",
    )
    doc_mapping = lookup(
        sketches,
        distinct_sets.selectExpr("fingerprint", "doc_id AS representative"),
        ["fingerprint"],
    )
    doc_mapping = materialize(
        doc_mapping.select("doc_id", "n_shingles", "representative"), "rows"
    )
    release_materialized(sketches)
    return doc_mapping, distinct_sets


def _find_candidate_groups(
    distinct_sets: DataFrame, coordinates: int, needed: int, block_members: int
) -> DataFrame:
    """Return the sets that collide with another in at least ``needed`` coordinates, grouped by connected component."""
    postings = distinct_sets.select("id", F.posexplode("signature")).selectExpr(
        "id", f"col * {coordinates}L + pos AS list"
    )
    list_lengths = postings.groupBy("list").agg(F.count("*").alias("length"))
    shared_lists = materialize(list_lengths.filter("length > 1"), "shared_lists")
    # Singleton posting lists were filtered out, but they sort first and still count towards the prefix length.
    prefix = F.slice(F.sort_array("lists"), 1, F.size("lists") - needed + 1)
    prefixes = (
        postings.join(shared_lists, "list")
        .repartition("id")
        .groupBy("id")
        .agg(F.collect_list(F.struct("length", "list")).alias("lists"))
        .filter(F.size("lists") >= needed)
        .select(
            F.explode(prefix["list"]).alias("group"), "id", F.lit(1).alias("weight")
        )
    )
    prefixes = materialize(prefixes, "prefixes")
    links = link_groups(
        prefixes,
        distinct_sets.select("id", "payload"),
        partial(_make_collision_matcher, needed),
        block_members,
    )
    release_materialized(shared_lists, prefixes)
    members = connected_components(links).selectExpr(
        "explode(array(node, component)) AS id", "component AS group"
    )
    return materialize(
        members.distinct()
        .join(distinct_sets, "id")
        .select("group", "doc_id", "text_hash"),
        "candidates",
    )


def _verify_candidates(
    texts: DataFrame,
    candidates: DataFrame,
    width: int,
    similarity: float,
    block_members: int,
) -> DataFrame:
    def build_shingle_payloads(chunk: pa.Array) -> dict:
        sets = shingle_sets(chunk, width)
        return {
            "payload": [shingles.tobytes() for shingles in sets],
            "weight": [1 + len(shingles) // _SHINGLES_PER_MEMBER for shingles in sets],
        }

    candidate_texts = broadcast_join_if_small(
        texts, candidates, ["doc_id", "text_hash"], "inner"
    ).dropDuplicates(["doc_id", "text_hash"])
    candidate_sets = with_arrow_columns(
        candidate_texts, build_shingle_payloads, "payload binary, weight long", "text"
    )
    candidate_sets = materialize(
        candidate_sets.selectExpr("group", "doc_id AS id", "weight", "payload"),
        "full_sets",
    )
    matcher = partial(_make_jaccard_matcher, Fraction(similarity).limit_denominator())
    links = link_groups(
        candidate_sets.drop("payload"),
        candidate_sets.select("id", "payload"),
        matcher,
        block_members,
    )
    release_materialized(candidate_sets)
    return links


def _make_collision_matcher(needed: int, payloads: pa.Array) -> Callable:
    signatures = to_byte_buffer(payloads)[0].reshape(len(payloads), -1)
    return (
        lambda left, right: np.count_nonzero(
            signatures[left] == signatures[right], axis=1
        )
        >= needed
    )


def _make_jaccard_matcher(similarity: Fraction, payloads: pa.Array) -> Callable:
    data, byte_offsets = to_byte_buffer(payloads)
    encoded = pa.array(data.copy().view(np.uint64)).dictionary_encode()
    shingles = encoded.indices.to_numpy()
    offsets = byte_offsets // 8
    sizes = np.diff(offsets)
    in_left_set = np.zeros(len(encoded.dictionary), bool)

    def match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlap = np.zeros(len(left), np.int64)
        for start, end in pairwise(run_offsets(left)):
            left_shingles = shingles[offsets[left[start]] : offsets[left[start] + 1]]
            right_indices = right[start:end]
            in_left_set[left_shingles] = True
            is_shared = in_left_set[
                shingles[ranges(offsets[right_indices], sizes[right_indices])]
            ]
            overlap[start:end] = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[right_indices])[:-1], dtype=np.int64
            )
            in_left_set[left_shingles] = False
        return (
            overlap * similarity.denominator
            >= (sizes[left] + sizes[right] - overlap) * similarity.numerator
        )

    return match
