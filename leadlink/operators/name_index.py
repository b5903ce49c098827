"""Exact candidate index for name pairs in a market that share a token and can reach a token-set score threshold.

Names are joined on *signatures*. An ordinary token is its own signature. A *frequent* token (``crowded``) is not,
as it would generate too many pairs. Two names that share only frequent tokens can reach the threshold in
two ways, and each case has signatures for every subset of a name's frequent tokens:

* The shared tokens cover enough of one name. It then joins to, and matches, every name that contains them.
* The remainders of the two names are within edit distance k. One remainder is split into k + 1 segments, one of
  which must appear unchanged at a nearby position in the other (Li, Deng, Wang and Feng, Pass-Join, 2011).

Names that are too long or have too many frequent tokens fall back to joining on each frequent token.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.functions import similarity
from leadlink.functions.columns import with_computed
from leadlink.operators.skew import broadcast_join_if_small, salted_join
from leadlink.session import materialize, materialize_with_metrics
from leadlink.settings import LEFT, RIGHT, SIDES

# A token is frequent if it generates more than this many pairs per name that contains it.
PAIRS_PER_NAME = 100

_TOKEN_KEY = ["global_entity_id", "token"]
_MAX_CROWDED_TOKENS, _MAX_EDITS = 4, 8
_ROUNDING_TOLERANCE = 1e-9


def generate_candidate_pairs(
    leads: DataFrame,
    targets: DataFrame,
    threshold: float,
    pairs_per_name: int = PAIRS_PER_NAME,
) -> DataFrame:
    """Return same-market pairs that share a token, including all that reach ``threshold``. May contain duplicates.

    Both inputs must be distinct rows with ``global_entity_id`` and ``name_stop``. The output renames ``name_stop``
    to ``<side>_name`` and adds ``<side>_profile``. Filters on the result are pushed into the join.
    """
    profile = {"profile": similarity.token_profile("name_stop")}
    names = {
        LEFT: with_computed(leads, profile),
        RIGHT: with_computed(targets, profile),
    }
    frequent_tokens, n_frequent = _find_frequent_tokens(leads, targets, pairs_per_name)

    def build_side_signatures(side: str) -> DataFrame:
        if n_frequent and 0 < threshold <= 1:
            df = _build_signatures(
                _with_frequent_tokens(names[side], frequent_tokens), side, threshold
            )
        else:
            df = names[side].withColumn("signature", F.explode(_tokens()))
        df = df.select(*names[side].columns, "signature")
        return df.withColumnsRenamed(
            {"name_stop": f"{side}_name", "profile": f"{side}_profile"}
        )

    join_keys = ["global_entity_id", "signature"]
    return salted_join(
        build_side_signatures(LEFT),
        build_side_signatures(RIGHT),
        join_keys,
        left_id="left_name",
        right_id="right_name",
    ).drop("signature")


def _tokens() -> Column:
    return F.array_distinct(F.split("name_stop", " "))


def _find_frequent_tokens(
    leads: DataFrame, targets: DataFrame, pairs_per_name: int
) -> tuple[DataFrame, int]:
    left, right = (
        df.select(
            "global_entity_id",
            F.explode(_tokens()).alias("token"),
            F.lit(side).alias("side"),
        )
        for side, df in zip(SIDES, (leads, targets), strict=True)
    )
    n_left, n_right = (
        F.count_if(F.col("side") == side).cast("double") for side in SIDES
    )
    token_stats = (
        left.union(right)
        .groupBy(*_TOKEN_KEY)
        .agg((n_left * n_right / (n_left + n_right)).alias("pairs"))
    )
    return materialize_with_metrics(
        token_stats.filter(F.col("pairs") > pairs_per_name),
        "crowded_tokens",
        F.count("*"),
    )


def _with_frequent_tokens(names: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    tokens = broadcast_join_if_small(
        names.withColumn("token", F.explode(_tokens())), frequent_tokens, _TOKEN_KEY
    )
    frequent_in_name = F.sort_array(
        F.collect_list(F.when(F.isnotnull("pairs"), F.col("token")))
    )
    return materialize(
        tokens.groupBy(*names.columns).agg(frequent_in_name.alias("crowded")), "names"
    )


def _build_signatures(names: DataFrame, side: str, threshold: float) -> DataFrame:
    other_side = RIGHT if side == LEFT else LEFT
    length = F.col("profile.length")
    max_length = int(_MAX_EDITS / max(1 - threshold, 0.01))
    needs_fallback = (F.size("crowded") > _MAX_CROWDED_TOKENS) | (length > max_length)

    def hash_tokens(tokens: Column | str, namespace: str) -> Column:
        return F.transform(tokens, lambda token: F.xxhash64(F.lit(namespace), token))

    token_signatures = F.concat(
        hash_tokens(F.array_except(_tokens(), "crowded"), "token"),
        hash_tokens("crowded", f"unwieldy {other_side}"),
        F.when(needs_fallback, hash_tokens("crowded", f"unwieldy {side}")).otherwise(
            F.array()
        ),
    )
    subset_masks = F.sequence(
        F.lit(1), F.call_function("shiftleft", F.lit(1), F.size("crowded")) - 1
    )
    split = (
        names.filter(~needs_fallback & (F.size("crowded") > 0))
        .withColumn("subset", F.explode(subset_masks))
        .withColumn(
            "shared",
            F.filter("crowded", lambda _, index: F.getbit("subset", index) == 1),
        )
        .withColumn(
            "rest",
            F.array_join(
                F.array_except(similarity.profile_tokens(F.col("profile")), "shared"),
                " ",
            ),
        )
        .withColumn("shared", F.array_join("shared", " "))
    )
    is_covered = F.length("shared") >= threshold * length - _ROUNDING_TOLERANCE
    covered_sides = F.array_compact(
        F.array(F.lit(other_side), F.when(is_covered, side))
    )
    coverage_signatures = F.transform(
        covered_sides, lambda covered_side: F.xxhash64(covered_side, "shared")
    )
    segment_df = (_build_lead_segments if side == LEFT else _build_target_windows)(
        split.filter(~is_covered), threshold, max_length
    )
    signature_dfs = names.withColumn(
        "signature", F.explode(token_signatures)
    ), split.withColumn("signature", F.explode(coverage_signatures))
    return reduce(
        DataFrame.union,
        (df.select(*names.columns, "signature") for df in (*signature_dfs, segment_df)),
    )


def _max_edits(length: Column, threshold: float) -> Column:
    """Return the maximum edit distance allowed between remainders, given the length of the longer name."""
    return F.floor((1 - threshold) * length + _ROUNDING_TOLERANCE).cast("int")


def _max_match_length(threshold: float, max_length: int) -> Column:
    return F.least(
        F.floor(F.col("profile.length") / threshold + _ROUNDING_TOLERANCE),
        F.lit(max_length),
    ).cast("int")


def _build_lead_segments(
    split: DataFrame, threshold: float, max_length: int
) -> DataFrame:
    """Segment and hash each lead's remainder, once per edit limit implied by the possible target lengths."""
    min_edits, max_edits = (
        _max_edits(n, threshold)
        for n in (F.col("profile.length"), _max_match_length(threshold, max_length))
    )
    segments = _explode_segments(
        split.withColumn(
            "edits", F.explode(F.sequence(min_edits, max_edits))
        ).withColumn("size", F.length("rest"))
    )
    return segments.withColumn("signature", _hash_segment(F.col("start")))


def _build_target_windows(
    split: DataFrame, threshold: float, max_length: int
) -> DataFrame:
    """Hash every substring of a target's remainder that could match a lead segment, for each possible lead length.

    In a match, some segment ``i`` is unchanged, with at most ``i`` edits before it and ``edits - i`` after it.
    """
    length = F.col("profile.length")
    lead_lengths = F.sequence(
        length - _max_edits(length, threshold), _max_match_length(threshold, max_length)
    )
    length_diff = length - F.col("partner")
    segment_index = F.col("number")
    segments = _explode_segments(
        split.withColumn("partner", F.explode(lead_lengths))
        .withColumns(
            {
                "edits": _max_edits(F.greatest(length, "partner"), threshold),
                "size": F.length("rest") - length_diff,
            }
        )
        .filter(F.col("size") > 0)
    )
    return (
        segments.withColumn(
            "shift", F.explode(F.sequence(-segment_index, segment_index))
        )
        .filter(F.abs(length_diff - F.col("shift")) <= F.col("edits") - segment_index)
        .filter(
            (F.col("start") + F.col("shift")).between(
                0, F.length("rest") - F.col("width")
            )
        )
        .withColumn("signature", _hash_segment(F.col("start") + F.col("shift")))
    )


def _explode_segments(df: DataFrame) -> DataFrame:
    """Return one row for each of the ``edits + 1`` near-equal segments of a string of length ``size``."""

    def segment_start(index: Column) -> Column:
        return F.floor(index * F.col("size") / (F.col("edits") + 1)).cast("int")

    start = segment_start(F.col("number"))
    end = segment_start(F.col("number") + 1)
    segments = df.withColumn("number", F.explode(F.sequence(F.lit(0), "edits")))
    return segments.withColumns({"start": start, "width": end - start})


def _hash_segment(start: Column) -> Column:
    return F.xxhash64(
        "shared",
        "size",
        "edits",
        "number",
        F.substring("rest", start + 1, F.col("width")),
    )
