"""Jobs that use only business names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlink.operators import name_matching, scoring, vocabulary
from leadlink.operators.markets import NameFilter
from leadlink.plans.steps import PipelineSteps
from leadlink.plans.training import train_name_only_model
from leadlink.session import materialize, create_scratch_dir
from leadlink.settings import LEFT, NAME_ONLY, NAME_ONLY_THRESHOLD, SIDES
from leadlink.sources import outputs

MIN_BRANCHES = 3


def brand_match(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = NAME_ONLY_THRESHOLD,
    markets: NameFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Match leads to CRM brands by name, ignoring location, and overwrite the selected markets in ``brand_matches``."""
    steps = PipelineSteps(spark, data_dir, markets)
    matches = steps.brand_matches(steps.inputs(LEFT), threshold)
    table = outputs.BRAND_MATCHES.at(spark, output_dir).upsert(
        matches, clear=steps.feeds(*SIDES)
    )
    return table.read().drop("global_entity_id")


def chain_match(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = NAME_ONLY_THRESHOLD,
    min_branches: int = MIN_BRANCHES,
    markets: NameFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Find unmatched leads that are likely new branches of a CRM chain.

    Overwrites the selected markets in ``chain_matches``.
    """
    steps = PipelineSteps(spark, data_dir, markets)
    names = materialize(
        steps.prepared(*SIDES).select(
            "side", "row_id", "global_entity_id", "name_stop"
        ),
        "names",
    )
    matches = _find_chain_matches(steps, names, threshold, min_branches).drop(
        "first_branch"
    )
    table = outputs.CHAIN_MATCHES.at(spark, output_dir).upsert(
        matches, clear=steps.feeds(*SIDES)
    )
    return table.read().drop("global_entity_id")


def chain_match_probabilities(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = NAME_ONLY_THRESHOLD,
    min_branches: int = MIN_BRANCHES,
    markets: NameFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score each chain match with the name-only model so that low-confidence matches can be reviewed first.

    Uses the latest name-only model in ``trained_models``, training one if none exists.
    """
    steps = PipelineSteps(spark, data_dir, markets)
    output_dir = output_dir or create_scratch_dir(spark)
    models_table = outputs.TRAINED_MODELS.at(spark, output_dir)
    is_name_only = F.col("model_type") == NAME_ONLY
    if models_table.read().filter(is_name_only).isEmpty():
        train_name_only_model(spark, data_dir, output_dir=output_dir)
    (version,) = (
        models_table.read()
        .filter(is_name_only)
        .agg(F.max_by("model_version", "entry_id"))
        .first()
    )
    preprocessed = materialize(steps.prepared(*SIDES), "processed")
    matches = _find_chain_matches(steps, preprocessed, threshold, min_branches)
    scored_matches = name_matching.score_chain_matches(
        matches, preprocessed, scoring.load_models(models_table.read(), version)
    )
    return scored_matches.drop("global_entity_id")


def _find_chain_matches(
    steps: PipelineSteps, preprocessed: DataFrame, threshold: float, min_branches: int
) -> DataFrame:
    names = preprocessed.select("side", "row_id", "global_entity_id", "name_stop")
    leads, crm_records = (names.filter(F.col("side") == side) for side in SIDES)
    unmatched_leads = name_matching.exclude_published_matches(
        leads, steps.table("published_matches")
    )
    return name_matching.match_chains(
        materialize(unmatched_leads, "leads"), crm_records, threshold, min_branches
    )


def approx_name_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.6,
    miss_chance: float = 0.01,
    markets: NameFilter = None,
) -> DataFrame:
    """Find similar lead and CRM names per market by trigram similarity, including misspellings that share no token."""
    return name_matching.find_trigram_neighbours(
        PipelineSteps(spark, data_dir, markets).prepared(*SIDES), threshold, miss_chance
    )


def name_vector_similarity(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute TF-IDF cosine similarity of the names in labelled pairs, saving the IDF weights to ``token_weights``."""
    steps = PipelineSteps(spark, data_dir)
    token_weights = vocabulary.fit_token_weights(steps.current_listings())
    weights_table = outputs.TOKEN_WEIGHTS.at(spark, output_dir).overwrite(token_weights)
    return vocabulary.compute_name_cosine(
        steps.table("labelled_pairs"), weights_table.read()
    )


def stop_word_mining(
    spark: SparkSession, data_dir: str, *, per_country: int = 30
) -> DataFrame:
    """Suggest stop words: the tokens with the highest document frequency in each country's business names."""
    steps = PipelineSteps(spark, data_dir)
    return vocabulary.find_common_tokens(
        steps.current_listings(), steps.table("markets"), per_country
    )
