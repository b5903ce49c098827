"""Builds the intermediate DataFrames shared by many jobs from the input tables."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlink.functions.columns import any_of
from leadlink.operators import (
    candidates,
    inputs,
    labels,
    listings,
    pairs,
    postprocess,
    score_log,
    scoring,
)
from leadlink.operators.catalogue import parse_feature_names
from leadlink.operators.features import FEATURE_INPUTS, FEATURES, labelled_features
from leadlink.operators.markets import (
    NameFilter,
    matches_filter,
    get_market_countries,
    get_market_sources,
)
from leadlink.operators.name_matching import (
    get_brand_names,
    match_brands,
    with_name_stop,
)
from leadlink.operators.plugins import get_plugin_names
from leadlink.operators.preprocess import prepare_sides
from leadlink.operators.vocabulary import fit_token_weights
from leadlink.session import materialize, run_concurrently, repartition_small_scan
from leadlink.settings import (
    CRM_SOURCE,
    DEFAULT_RULES,
    LEFT,
    RIGHT,
    SIDES,
    CandidateRules,
    validate_allowed_values,
)
from leadlink.sources import files, outputs, sheets
from leadlink.sources.warehouse import input_path, read_input

_LISTING_BYTES_PER_BUCKET = 32 << 20
# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000


class PipelineSteps:
    """Pipeline steps over the input tables in ``data_dir``, filtered by market and lead source (``None``: all)."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        markets: NameFilter = None,
        lead_sources: NameFilter = None,
        right_source: str = CRM_SOURCE,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.markets = markets
        self.lead_sources = lead_sources
        self.right_source = right_source
        self._countries = (
            None
            if markets is None
            else get_market_countries(self.table("markets"), markets)
        )

    def digest(self, parameters: object) -> str:
        """Return a short hash of the data directory, the market and source filters, and ``parameters``."""
        scope = [
            None if names is None else sorted(set(names))
            for names in (self.markets, self.lead_sources)
        ]
        hash_input = repr((str(self.data_dir), scope, self.right_source, parameters))
        return hashlib.sha256(hash_input.encode()).hexdigest()[:12]

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    def buckets(self) -> int:
        """Return the bucket count for a pair table, based on the size of the listings table.

        Each bucket is processed by one task, so the count is a multiple of the core count to avoid idle cores at the end.
        """
        min_buckets = (
            files.size_of(self.spark, input_path(self.data_dir, "listings"))
            // _LISTING_BYTES_PER_BUCKET
        )
        num_cores = self.spark.sparkContext.defaultParallelism
        return min(num_cores * max(math.ceil(min_buckets / num_cores), 1), _MAX_BUCKETS)

    def current_listings(self, loaded_before: date | None = None) -> DataFrame:
        feed = self.table("listings")
        return listings.get_current_versions(
            feed.filter(feed.report_date < loaded_before) if loaded_before else feed
        )

    def feeds(self, *sides: str) -> DataFrame:
        """Return the markets and sources in scope for the given sides."""
        return get_market_sources(
            self.table("markets"),
            sides,
            self.markets,
            self.lead_sources,
            self.right_source,
        )

    def screened(self, *sides: str, feed: DataFrame | None = None) -> DataFrame:
        """Return listing-market pairs with their screening outcome. Scope filters are also pushed down to the scan."""
        sources = {LEFT: self.lead_sources, RIGHT: [self.right_source]}
        feed = self.table("listings") if feed is None else feed
        in_scope = matches_filter("country_iso", self._countries) & any_of(
            matches_filter("lead_source", sources[side]) for side in sides
        )
        lookup_dfs = map(
            self.table, ("crm_accounts", "crm_leads", "record_types", "rejected_leads")
        )
        return inputs.screen_listings(
            feed.filter(in_scope), self.feeds(*sides), *lookup_dfs
        )

    def unmatched_leads(self, published_df: DataFrame | None = None) -> DataFrame:
        """Return the unmatched leads that form the left input of a delta run."""
        published_df = (
            self.table("published_matches") if published_df is None else published_df
        )
        return inputs.build_input_rows(
            inputs.filter_unmatched(self.screened(LEFT), published_df)
        )

    def changed_records(self, run_date: date, lookback_days: int) -> DataFrame:
        """Return the recently changed records that form the right input of a delta run."""
        changed_df = inputs.filter_recently_changed(
            self.table("listings"), run_date, lookback_days
        )
        return inputs.build_input_rows(self.screened(RIGHT, feed=changed_df))

    def inputs(self, *sides: str) -> DataFrame:
        return inputs.build_input_rows(self.screened(*sides))

    def prepared(self, *sides: str) -> DataFrame:
        return prepare_sides(self.inputs(*sides), self.table("markets"))

    def prepared_for(self, id_pairs_df: DataFrame) -> DataFrame:
        """Preprocess both sides, limited to the rows referenced by ``id_pairs_df``."""
        return prepare_sides(
            pairs.filter_paired_rows(self.inputs(*SIDES), id_pairs_df),
            self.table("markets"),
        )

    def halves(
        self, columns: Sequence[str] = pairs.COMPARED_COLUMNS
    ) -> tuple[DataFrame, DataFrame]:
        """Return the preprocessed leads (left) and CRM records (right), materialized for repeated scans."""
        return pairs.materialize_sides(self.prepared(*SIDES), columns)

    def candidates(self, rules: CandidateRules = DEFAULT_RULES) -> DataFrame:
        return candidates.find_candidates(*self.halves(), rules=rules)

    def stored_candidates(self) -> DataFrame:
        """Materialize all candidates for repeated scans, keeping only the columns the built-in features need."""
        return materialize(self.candidates().select(*FEATURE_INPUTS), "candidates")

    def catalogue(self, model_dir: str | None = None) -> DataFrame:
        """Read the models saved by training jobs in ``model_dir`` if given, otherwise the model catalogue."""
        return (
            outputs.TRAINED_MODELS.at(self.spark, model_dir).read()
            if model_dir
            else self.table("model_catalogue")
        )

    def require_models(self, version: str, model_dir: str | None = None) -> None:
        if (
            self.catalogue(model_dir)
            .filter(F.col("model_version") == version)
            .isEmpty()
        ):
            raise ValueError(f"unknown model version: {version!r}")

    def plugins_of(self, version: str, model_dir: str | None) -> list[str]:
        """Return the plug-in features used by the trained models. Catalogue models use none."""
        if not model_dir:
            return []
        models_df = self.catalogue(model_dir).filter(F.col("model_version") == version)
        feature_names = {
            name
            for (name,) in models_df.select(F.explode(parse_feature_names("features")))
            .distinct()
            .collect()
        }
        validate_allowed_values(
            "feature", feature_names, (*FEATURES, *get_plugin_names())
        )
        return sorted(feature_names - set(FEATURES))

    def models(
        self,
        version: str,
        model_dir: str | None = None,
        thresholds: Mapping[str, float] | None = None,
    ) -> DataFrame:
        plugins = self.plugins_of(version, model_dir)
        return scoring.load_models(
            self.catalogue(model_dir), version, thresholds, plugins
        )

    def token_weights(self, weights_dir: str | None) -> DataFrame:
        """Read the token weights from ``weights_dir``. If missing, fit them on all listings and save them first."""
        table = outputs.TOKEN_WEIGHTS.at(self.spark, weights_dir)
        return (
            table
            if table.exists()
            else table.create(fit_token_weights(self.current_listings()))
        ).read()

    def brand_matches(self, leads_df: DataFrame, threshold: float) -> DataFrame:
        """Return the best CRM brand match by name for each left input row that has one."""
        markets_df = self.table("markets")
        leads_df = with_name_stop(leads_df, "name", markets_df).select(
            "row_id", "global_entity_id", "name_stop"
        )
        brands_df = get_brand_names(
            self.table("listings"), self.table("crm_accounts"), markets_df
        )
        leads_df, brands_df = run_concurrently(
            self.spark, lambda df: materialize(df, "names"), [leads_df, brands_df]
        )
        return match_brands(leads_df, brands_df, threshold)

    def scores(self, model_version: str | None = None) -> DataFrame:
        """Return the latest valid score for each logged pair, optionally limited to one model version."""
        log_df = self.table("pair_scores")
        return score_log.latest_scores(
            log_df
            if model_version is None
            else log_df.filter(log_df.model_version == model_version)
        )

    def priorities(self) -> DataFrame:
        return postprocess.get_crm_priorities(
            self.table("crm_accounts"), self.table("crm_leads")
        )

    def accepted(self) -> DataFrame:
        """Return the currently accepted pairs from the score log as unranked intermediate rows."""
        return postprocess.get_accepted_pairs(self.scores(), self.priorities())

    def labels(self) -> DataFrame:
        """Return the latest valid label for each labelled pair."""
        return labels.get_latest_labels(self.table("labelled_pairs"))

    def labelled_features(self) -> DataFrame:
        return labelled_features(self.labels(), self.table("markets"))

    def claims(self) -> DataFrame:
        """Parse the field staff's audit sheets and return the valid lines."""
        return sheets.parse_valid_lines(
            repartition_small_scan(self.table("audit_lines"))
        )
