"""Table specs (schema, key and partitioning) for all output tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import functions as F

from leadlink.functions import row_ids
from leadlink.operators.instant import region_of
from leadlink.operators.listings import LEAD_KEY
from leadlink.sources.tables import TableSpec
from leadlink.sources.warehouse import INPUT_SCHEMAS

_PAIR_KEY = ("left_row_id", "right_row_id")
_LEAD_KEY = ("global_entity_id", "lead_provider", "lead_source", "lead_id")
_MARKET_KEY = ("global_entity_id",)
_MARKET_SOURCE_KEY = ("global_entity_id", "lead_source")

_BY_MARKET = partial(F.col, "global_entity_id")
_BY_SOURCE = partial(F.col, "lead_source")
_BY_LEAD_SOURCE = partial(row_ids.field, "left_row_id", "lead_source")
_BY_LEAD_MARKET = partial(row_ids.field, "left_row_id", "global_entity_id")
_BY_COHORT = partial(F.col, "cohort")

_PAIR_ID_SCHEMA = "left_row_id string, right_row_id string"
_LEAD_ID_SCHEMA = (
    "global_entity_id string, lead_provider string, lead_source string, lead_id string"
)
_MATCH_SCHEMA = (
    "sf_grid_id string, sf_status string, match_priority int, confidence double"
)
_SIMILARITY_SCHEMA = """
    haversine double, tokenset_name_stop double, tokenset_street_stop double, tokenset_name_local double,
    tokenset_name_local_transliterated double, tokenset_name_legal double"""
_FEATURE_SCHEMA = f"model_type string, {_SIMILARITY_SCHEMA}, jaro_winkler_name double, same_phone int, same_registration int"

# Intermediate tables for each stage of a matching run.
QUARANTINED_LISTINGS = TableSpec("quarantined_listings", INPUT_SCHEMAS["listings"])
INPUT = TableSpec(
    "input",
    """row_id string, global_entity_id string, country_iso string, name string, name_local string,
    name_legal string, name_translated string, street string, street_translated string,
    phone_number string, lat double, lng double, city_lat double, city_lng double, vendor_id string,
    lead_uuid string, report_date date, registration_number string""",
)
COMBINED_INPUT = TableSpec("input", f"side string, {INPUT.schema}")
PROCESSED = TableSpec(
    "processed",
    """side string, row_id string, global_entity_id string, country_iso string, name string,
    name_local string, name_legal string, name_stop string, name_stop_phonetic string,
    name_local_transliterated string, street string, street_stop string, street_stop_phonetic string,
    phone_number string, lat double, lng double, city_lat double, city_lng double,
    registration_number string""",
)
STAGE_CANDIDATES = TableSpec(
    "stage_candidates",
    f"""country_iso string, left_row_id string, left_name string, left_name_local string,
    left_name_stop string, left_name_stop_phonetic string, left_name_local_transliterated string,
    left_street string, left_street_stop string, left_street_stop_phonetic string,
    left_phone_number string, left_lat double, left_lng double, left_registration_number string,
    right_row_id string, right_name string, right_name_local string, right_name_legal string,
    right_name_stop string, right_name_stop_phonetic string, right_name_local_transliterated string,
    right_street string, right_street_stop string, right_street_stop_phonetic string,
    right_phone_number string, right_lat double, right_lng double, right_registration_number string,
    {_SIMILARITY_SCHEMA}""",
    key=_PAIR_KEY,
    cluster_by="left_row_id",
    part=_BY_LEAD_SOURCE,
)
CANDIDATES = TableSpec(
    "candidates", f"{STAGE_CANDIDATES.schema}, candidate_source string", key=_PAIR_KEY
)
UNIONED_CANDIDATES = replace(CANDIDATES, cluster_by="left_row_id", part=_BY_LEAD_SOURCE)
FEATURES = TableSpec(
    "features",
    f"{_PAIR_ID_SCHEMA}, country_iso string, {_FEATURE_SCHEMA}",
    key=_PAIR_KEY,
)
MATCHED = TableSpec(
    "matched",
    f"{_PAIR_ID_SCHEMA}, model_name string, model_type string, predicted_label int, prob double",
    key=_PAIR_KEY,
)
PREDICTION_CACHE = TableSpec(
    "prediction_cache",
    f"{_PAIR_ID_SCHEMA}, predicted_label int, prob double",
    key=_PAIR_KEY,
    part=_BY_LEAD_MARKET,
)
WORKING = TableSpec(
    "working",
    f"{_PAIR_ID_SCHEMA}, {_LEAD_ID_SCHEMA}, {_MATCH_SCHEMA}, lead_rank int",
    key=_MARKET_SOURCE_KEY,
    part=_BY_MARKET,
)

# Result tables for downstream consumers.
LEAD_MATCHES = TableSpec(
    "lead_matches",
    f"row_id string, {_LEAD_ID_SCHEMA}, {_MATCH_SCHEMA}",
    key=_MARKET_SOURCE_KEY,
    part=_BY_MARKET,
)
RUN_MATCHES = TableSpec(
    "run_matches",
    f"{LEAD_MATCHES.schema}, n_candidates bigint, n_accepted bigint",
    key=_MARKET_SOURCE_KEY,
    part=_BY_MARKET,
)
SOURCE_MATCHES = TableSpec(
    "source_matches",
    """row_id string, global_entity_id string, lead_source string, right_row_id string, right_lead_id string,
    confidence double, n_candidates bigint, n_accepted bigint""",
    key=_MARKET_SOURCE_KEY,
    part=_BY_MARKET,
)
FINAL_MATCHES = TableSpec(
    "final_matches",
    """global_entity_id string, lead_source string, row_id string, model_grid string, sf_grid_id string,
    sf_status string, confidence double, line_id bigint""",
    key=_MARKET_SOURCE_KEY,
    part=_BY_MARKET,
)
NEW_BUSINESSES = TableSpec(
    "new_businesses",
    "row_id string, global_entity_id string, business_id string, n_leads bigint, n_sources bigint, brand_grid string",
    key=_MARKET_KEY,
    part=_BY_MARKET,
)
PUBLISHED = TableSpec(
    "published", INPUT_SCHEMAS["published_matches"], key=_LEAD_KEY, part=_BY_MARKET
)
PUBLISHED_BACKUP = PUBLISHED.named("published_backup")
SHOP_WORKING = WORKING.named("shop_working")
SHOP_MATCHES = TableSpec("shop_matches", PUBLISHED.schema, labelled=True)
BRAND_MATCHES = TableSpec(
    "brand_matches",
    "global_entity_id string, row_id string, brand_grid string, score double, n_brands bigint",
    key=_MARKET_KEY,
    part=_BY_MARKET,
)
CHAIN_MATCHES = TableSpec(
    "chain_matches",
    "global_entity_id string, row_id string, chain_name string, n_branches bigint, score double",
    key=_MARKET_KEY,
    part=_BY_MARKET,
)

# Stage outputs of the latest run per market and source, for analysts. Bucketed so joins on the lead avoid a shuffle.
PERSISTED_STAGES = (
    *(
        TableSpec(
            stage.name,
            f"global_entity_id string, lead_source string, {stage.schema}",
            key=_MARKET_SOURCE_KEY,
            cluster_by="left_row_id",
            part=_BY_SOURCE,
        )
        for stage in (CANDIDATES, FEATURES, MATCHED)
    ),
    replace(RUN_MATCHES, name="output", cluster_by="row_id", part=_BY_SOURCE),
)

# Preprocessed CRM records for instant matching, and the latest listing per record (including excluded records).
CRM_INDEX = TableSpec(
    "crm_index",
    f"{PROCESSED.schema}, area int",
    key=("row_id",),
    part=region_of,
    sort_by="area",
)
CRM_VERSIONS = TableSpec(
    "crm_versions",
    INPUT_SCHEMAS["listings"],
    key=LEAD_KEY,
    part=partial(F.col, "country_iso"),
)

# Audits.
SHEET_LINES = TableSpec(
    "sheet_lines",
    """line_id bigint, global_entity_id string, lead_source string, vendor_name string, city string,
    address string, latitude double, longitude double, phone string, lead_id string, outcome string,
    grid string""",
    key=("line_id",),
)
QUARANTINED_LINES = TableSpec(
    "quarantined_lines",
    "line_id bigint, sheet_name string, csv_line string",
    key=("line_id",),
)
LOST_REASONS = TableSpec(
    "lost_reasons",
    f"{_PAIR_ID_SCHEMA}, country_iso string, pub_grid string, reason string, n_accepted bigint, match_prob double",
)
RUN_DIAGNOSIS = TableSpec(
    "run_diagnosis",
    f"""{_PAIR_ID_SCHEMA}, reason string, haversine double, tokenset_name_stop double, tokenset_street_stop double,
    jaro_winkler_name double, match_prob double, match_priority int, winner_grid string, winner_priority int""",
)
RUN_DIAGNOSIS_COUNTS = TableSpec(
    "run_diagnosis_counts", "reason string, n_pairs bigint"
)
QUARANTINED_OVERRIDES = TableSpec(
    "quarantined_overrides",
    "line_id bigint, global_entity_id string, lead_source string, lead_id string, grid string, reason string",
    key=_MARKET_SOURCE_KEY,
    part=_BY_MARKET,
)
EXCLUDED_LOOKALIKES = TableSpec(
    "excluded_lookalikes",
    f"{_PAIR_ID_SCHEMA}, lead_source string, sf_grid_id string, name_score double, distance_km double",
)

# Training.
TRAINING_PAIRS = TableSpec(
    "training_pairs", f"{INPUT_SCHEMAS['labelled_pairs']}, origin string"
)
TRAINING_COUNTS = TableSpec("training_counts", "country_iso string, n_pairs bigint")
TRAINING_FEATURES = TableSpec(
    "training_features",
    f"pair_id bigint, match_label int, labelled_on date, {_FEATURE_SCHEMA}",
)
FEATURE_DEFINITIONS = TableSpec("feature_definitions", "column_definitions string")
TRAINED_MODELS = TableSpec(
    "trained_models", INPUT_SCHEMAS["model_catalogue"], labelled=True
)
TRAINING_METRICS = TableSpec(
    "training_metrics",
    "run_name string, model_type string, data_split string, metric string, metric_value double",
)
COUNTRY_METRICS = TableSpec(
    "country_metrics",
    "model_version string, model_name string, model_type string, data_split string, metric string, metric_value double",
    labelled=True,
)
TUNING_LOG = TableSpec(
    "tuning_log",
    "run_name string, model_type string, setting string, f1_score double, kept boolean",
)
REGISTERED_MODELS = TableSpec(
    "registered_models",
    "model_type string, model_name string, model_version string, features string, threshold double, date_modified date",
    labelled=True,
)
TOKEN_WEIGHTS = TableSpec(
    "token_weights", "token string, n_documents bigint, weight double"
)

# Tables maintained by streaming jobs. A row stays in its ``cohort`` partition: see ``StreamJob.cohort``.
LIVE_LEADS = TableSpec(
    "live_leads",
    """country_iso string, lead_provider string, lead_source string, lead_id string, listing_id bigint,
    restaurant_name string, phone_number string, restaurant_lat double, restaurant_long double, cohort string""",
    key=LEAD_KEY,
    part=_BY_COHORT,
)
QUARANTINED_FEED = TableSpec(
    "quarantined_feed", INPUT_SCHEMAS["listings"], labelled=True
)
ANSWERS = TableSpec(
    "answers",
    """line_id bigint, line_status string, n_compared bigint, right_row_id string, match_prob double,
    predicted_label int""",
    labelled=True,
)
LATEST_SCORES = TableSpec(
    "latest_scores",
    f"{_PAIR_ID_SCHEMA}, match_priority int, prob double, cohort string",
    key=_PAIR_KEY,
    part=_BY_COHORT,
)
BEST_MATCHES = TableSpec(
    "best_matches",
    f"{_PAIR_ID_SCHEMA}, sf_status string, confidence double, n_pairs bigint, cohort string",
    key=("left_row_id",),
    part=_BY_COHORT,
)
DAILY_SCORES = TableSpec(
    "daily_scores",
    """score_day date, model_version string, model_type string, n_scores bigint, n_unusable bigint,
    n_accepted bigint, mean_match_prob double, last_batch bigint""",
    key=("score_day", "model_version", "model_type"),
    part=partial(F.year, "score_day"),
)
RIVAL_PRESENCE = TableSpec(
    "rival_presence",
    """rival_rest_id string, first_seen date, last_seen date, n_days bigint, n_locations bigint,
    nearest_km double, seen_open boolean, cohort string""",
    key=("rival_rest_id",),
    part=_BY_COHORT,
)
