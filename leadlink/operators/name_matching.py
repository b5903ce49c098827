"""Market-wide, name-only matching for brands, chains and near-duplicate spellings.

Names are heavily duplicated, so each search runs on distinct names and joins the results back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlink.functions import minhash, row_ids, similarity, text
from leadlink.functions.columns import with_computed
from leadlink.operators import pairs
from leadlink.operators.features import with_features
from leadlink.operators.listings import get_current_versions
from leadlink.operators.markets import with_stop_words
from leadlink.operators.name_index import PAIRS_PER_NAME, generate_candidate_pairs
from leadlink.operators.ranking import first_per_group
from leadlink.operators.scoring import with_match_prob
from leadlink.operators.skew import lookup, salted_join
from leadlink.session import materialize
from leadlink.settings import ALL_COUNTRIES, CRM_SOURCE, LEFT, NAME_ONLY, RIGHT

_NAME = ["global_entity_id", "name_stop"]


def with_name_stop(rows: DataFrame, name: str, market_settings: DataFrame) -> DataFrame:
    """Add ``name_stop``: the raw column ``name``, normalised and with the market's stop words removed."""
    normalized = with_stop_words(rows, market_settings).withColumn(
        "name_stop", text.normalize(name)
    )
    return normalized.withColumn(
        "name_stop", text.without_stop_words("name_stop", "stop_words")
    ).drop("stop_words")


def find_similar_names(
    leads: DataFrame,
    targets: DataFrame,
    threshold: float,
    pairs_per_name: int = PAIRS_PER_NAME,
) -> DataFrame:
    """Pair each distinct lead name with same-market targets that share a token and score at least ``threshold``.

    Both inputs need ``global_entity_id`` and ``name_stop``. The output has those two lead columns, the target's
    columns (with its name as ``right_name``) and ``score``. Only candidate pairs from the index are scored.
    """
    left_profile = F.col("left_profile")
    right_profile = F.col("right_profile")
    candidates = generate_candidate_pairs(
        leads.select(*_NAME).distinct(), targets, threshold, pairs_per_name
    )
    prefiltered = candidates.filter(
        similarity.passes_sketch_filter(left_profile, right_profile, threshold)
    )
    return (
        with_computed(
            prefiltered,
            {"score": similarity.profile_score(left_profile, right_profile)},
        )
        .filter(F.col("score") >= threshold)
        .withColumnRenamed("left_name", "name_stop")
        .drop("left_profile", "right_profile")
        .distinct()
    )


def get_brand_names(
    listings: DataFrame, crm_accounts: DataFrame, market_settings: DataFrame
) -> DataFrame:
    """Return current, non-deleted CRM records of brand accounts, with names normalised for the account's market."""
    accounts = crm_accounts.filter(F.col("branch_type") == "Brand")
    grids = accounts.select(
        F.col("grid__c").alias("lead_id"), "global_entity_id"
    ).distinct()
    crm_listings = listings.filter(F.col("lead_source") == CRM_SOURCE).drop(
        "global_entity_id"
    )
    brands = get_current_versions(
        lookup(crm_listings, grids, ["lead_id"], "inner")
    ).filter("isdeleted IS NOT TRUE")
    normalized = with_name_stop(brands, "restaurant_name", market_settings)
    return normalized.select(*_NAME, F.col("lead_id").alias("brand_grid")).distinct()


def match_brands(leads: DataFrame, brands: DataFrame, threshold: float) -> DataFrame:
    """Return each lead's best-matching brand and the number of matching brands. Unmatched leads are dropped."""
    best_matches = (
        find_similar_names(leads, brands, threshold)
        .groupBy(*_NAME)
        .agg(
            F.min_by("brand_grid", F.struct(-F.col("score"), "brand_grid")).alias(
                "brand_grid"
            ),
            F.max("score").alias("score"),
            F.count_distinct("brand_grid").alias("n_brands"),
        )
    )
    return lookup(leads, best_matches, _NAME, "inner").select(
        "global_entity_id", "row_id", "brand_grid", "score", "n_brands"
    )


def exclude_published_matches(leads: DataFrame, published: DataFrame) -> DataFrame:
    """Return the leads that have no published CRM match in their market."""
    matched = published.filter(F.isnotnull("sf_grid_id")).select(
        row_ids.pack(*row_ids.ID_FIELDS).alias("row_id")
    )
    return leads.join(matched.distinct(), "row_id", "left_anti")


def match_chains(
    leads: DataFrame, records: DataFrame, threshold: float, min_branches: int
) -> DataFrame:
    """Return each lead's best-matching chain: a name shared by at least ``min_branches`` CRM records in its market."""
    name_counts = records.groupBy(*_NAME).agg(
        F.count("*").alias("n_branches"), F.min("row_id").alias("first_branch")
    )
    chains = name_counts.filter(F.col("n_branches") >= min_branches)
    order_by = [F.desc("score"), F.desc("n_branches"), F.asc("right_name")]
    best_matches = first_per_group(
        find_similar_names(leads, chains, threshold), _NAME, order_by
    )
    return lookup(leads, best_matches, _NAME, "inner").select(
        "global_entity_id",
        "row_id",
        F.col("right_name").alias("chain_name"),
        "n_branches",
        "score",
        "first_branch",
    )


def score_chain_matches(
    matches: DataFrame, prepared: DataFrame, models: DataFrame
) -> DataFrame:
    """Add the name-only model's ``match_prob`` for each matched lead and the first branch of its chain."""
    id_pairs = matches.drop("global_entity_id").withColumns(
        {"left_row_id": F.col("row_id"), "right_row_id": F.col("first_branch")}
    )
    similarities = pairs.with_similarities(
        pairs.join_sides(id_pairs, *pairs.split_sides(prepared)), profiled=False
    )
    features = with_features(similarities).withColumn("model_type", F.lit(NAME_ONLY))
    return with_match_prob(features, models, ALL_COUNTRIES).select(
        *matches.columns, "match_prob"
    )


def find_trigram_neighbours(
    prepared: DataFrame, threshold: float, false_negative_rate: float
) -> DataFrame:
    """Find non-identical left and right names in a market whose trigram Jaccard similarity reaches ``threshold``.

    MinHash LSH generates candidates, which are verified with the exact similarity. A pair exactly at the threshold
    is missed with probability ``false_negative_rate``, more similar pairs far less often. Candidates that merely
    share a word grow quadratically with market size, so a bitmap filter prunes them inside the join.
    """
    names = (
        prepared.select("side", *_NAME)
        .distinct()
        .withColumn("trigrams", text.trigrams(F.col("name_stop")))
    )
    bands = minhash.band_keys(
        F.col("trigrams"), minhash.required_bands(threshold, false_negative_rate)
    )
    sketches = names.withColumns(
        {"bands": bands, **minhash.build_bitmap(F.col("trigrams"))}
    ).drop("trigrams")
    # Materialize to keep the generated ids stable. They act as surrogate keys until the pairs are deduplicated.
    name_bands = materialize(
        sketches.withColumn("id", F.monotonically_increasing_id()), "name_bands"
    )
    sides = {
        side: name_bands.filter((F.col("side") == side) & (F.col("n_members") > 0))
        for side in (LEFT, RIGHT)
    }
    left, right = (
        df.selectExpr(
            "global_entity_id",
            *[f"{name} AS {side}_{name}" for name in ("id", *minhash.BITMAP_COLUMNS)],
            "explode(bands) AS band",
        )
        for side, df in sides.items()
    )
    candidates = salted_join(
        left,
        right,
        ["global_entity_id", "band"],
        left_id="left_id",
        right_id="right_id",
    )
    prefiltered = candidates.filter(
        minhash.passes_bitmap_filter("left_", "right_", threshold)
    )
    prefiltered = prefiltered.select(
        "global_entity_id", "left_id", "right_id"
    ).distinct()
    for side, df in sides.items():
        name_lookup = df.selectExpr(f"id AS {side}_id", f"name_stop AS {side}_name")
        prefiltered = lookup(prefiltered, name_lookup, [f"{side}_id"], "inner").drop(
            f"{side}_id"
        )
    jaccard = similarity.trigram_jaccard(F.col("left_name"), F.col("right_name"))
    scored = with_computed(
        prefiltered.filter("left_name != right_name"), {"jaccard": jaccard}
    )
    return scored.filter(F.col("jaccard") >= threshold)
