"""Token frequencies, IDF weights and TF-IDF cosine similarity for business names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlink.functions import text
from leadlink.functions.columns import is_true
from leadlink.operators.ranking import top_per_group
from leadlink.operators.skew import broadcast_join_if_small, lookup
from leadlink.session import materialize
from leadlink.settings import SIDES

# Sentinel token appended to every name so the same aggregation also counts names. Real tokens are never empty.
_EVERY_NAME = ""


def _count_document_frequencies(leads: DataFrame, *per: str) -> DataFrame:
    tokens = F.array_append(
        F.array_distinct(F.split(text.normalize("restaurant_name"), " ")), _EVERY_NAME
    )
    return (
        leads.select(*per, F.explode(tokens).alias("token"))
        .groupBy(*per, "token")
        .agg(F.count("*").alias("n"))
    )


def find_common_tokens(
    leads: DataFrame, market_settings: DataFrame, per_country: int
) -> DataFrame:
    """Return each country's most frequent name tokens, flagging those that are stop words in any of its markets."""
    counts = _count_document_frequencies(leads, "country_iso")
    top_tokens = top_per_group(
        counts, ["country_iso"], [F.desc("n"), F.asc("token")], per_country + 1, "place"
    )
    stop_words = market_settings.select(
        F.col("country_code").alias("country_iso"),
        F.explode("stop_words").alias("token"),
        F.lit(True).alias("listed"),
    )
    return (
        top_tokens.withColumn(
            "n_names", F.max("n").over(Window.partitionBy("country_iso"))
        )
        .filter(F.col("token") != _EVERY_NAME)
        .join(stop_words.distinct(), ["country_iso", "token"], "left")
        .select(
            "country_iso",
            "token",
            (F.col("place") - 1).alias("token_rank"),
            F.col("n").alias("n_leads"),
            (F.col("n") / F.col("n_names")).alias("lead_share"),
            is_true(F.col("listed")).alias("already_listed"),
        )
    )


def fit_token_weights(leads: DataFrame, *per: str) -> DataFrame:
    """Compute each token's smoothed inverse document frequency, optionally grouped by the ``per`` columns.

    The row with a null token holds the weight for out-of-vocabulary tokens.
    """
    counts = materialize(_count_document_frequencies(leads, *per), "token_counts")
    is_total = F.col("token") == _EVERY_NAME
    n_documents = F.when(is_total, 0).otherwise(F.col("n"))
    return _with_lookup_value(
        counts, counts.filter(is_total).select(*per, F.col("n").alias("n_names"))
    ).select(
        *per,
        F.when(~is_total, F.col("token")).alias("token"),
        n_documents.alias("n_documents"),
        (F.log((1 + F.col("n_names")) / (1 + n_documents)) + 1).alias("weight"),
    )


def _with_lookup_value(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Add the last column of ``values`` to ``rows``. Its other columns, if any, must form a unique join key."""
    *join_keys, value_column = values.columns
    return (
        broadcast_join_if_small(rows, values, join_keys)
        if join_keys
        else rows.withColumn(value_column, values.scalar())
    )


def compute_name_cosine(pairs: DataFrame, weights: DataFrame, *per: str) -> DataFrame:
    """Return the cosine similarity from ``with_name_cosine`` and the shared token count for each ``pair_id``."""
    n_shared = F.array_size(
        F.array_intersect(*(_tokens(f"{side}_name") for side in SIDES))
    )
    return (
        with_name_cosine(pairs, weights, "cosine", per)
        .groupBy("pair_id")
        .agg(
            F.max("cosine").alias("cosine"),
            F.coalesce(F.max(n_shared), F.lit(0)).alias("n_shared"),
        )
    )


def with_name_cosine(
    pairs: DataFrame,
    weights: DataFrame,
    output_column: str,
    per: Sequence[str] = (),
    source: DataFrame | None = None,
) -> DataFrame:
    """Add the cosine similarity of the two names' TF-IDF vectors as ``output_column``.

    The vocabulary grows with the data, so it is joined rather than hashed or held in a model object. Each
    distinct name is joined once. Names come from a second scan of ``pairs``, or from a cheaper ``source`` if given.
    Weights fitted per group are joined on the pair's ``per`` columns; if a group has no weights, all tokens weigh 1.
    """
    join_keys = {
        side: F.struct(*per, F.col(f"{side}_name").alias("name")) for side in SIDES
    }
    names = (
        (pairs if source is None else source)
        .select(F.inline(F.array(*join_keys.values())))
        .distinct()
    )
    vectors = materialize(_build_name_vectors(names, weights, per), "name_vectors")
    for side, join_key in join_keys.items():
        side_vectors = vectors.select(
            F.struct(*per, "name").alias("_name"),
            F.col("vector").alias(f"_{side}_vector"),
        )
        pairs = lookup(
            pairs.withColumn("_name", join_key), side_vectors, ["_name"]
        ).drop("_name")
    left, right = (F.col(f"_{side}_vector") for side in SIDES)
    shared_tokens = F.array_intersect(F.map_keys(left), F.map_keys(right))
    dot_product = F.aggregate(
        shared_tokens, F.lit(0.0), lambda acc, token: acc + left[token] * right[token]
    )
    squared_norms = [
        F.aggregate(F.map_values(vector), F.lit(0.0), lambda acc, x: acc + x * x)
        for vector in (left, right)
    ]
    cosine = F.try_divide(dot_product, F.sqrt(squared_norms[0] * squared_norms[1]))
    return pairs.withColumn(output_column, cosine).drop("_left_vector", "_right_vector")


def _tokens(name: str) -> Column:
    return F.split(text.normalize(name), " ")


def _build_name_vectors(
    names: DataFrame, weights: DataFrame, per: Sequence[str]
) -> DataFrame:
    """Build a map of token to TF-IDF value, sorted by token, for each name that has tokens."""
    counts = (
        names.select("*", F.explode_outer(_tokens("name")).alias("token"))
        .groupBy(*per, "name", "token")
        .count()
    )
    counts = _with_lookup_value(
        counts, weights.filter(F.isnull("token")).selectExpr(*per, "weight AS unseen")
    )
    entry = F.struct(
        "token", F.col("count") * F.coalesce("weight", "unseen", F.lit(1.0))
    )
    return (
        lookup(
            counts.filter(F.isnotnull("token")),
            weights.select(*per, "token", "weight"),
            [*per, "token"],
        )
        .groupBy(*per, "name")
        .agg(F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("vector"))
    )
