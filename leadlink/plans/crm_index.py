"""Jobs that maintain a persistent index of preprocessed CRM records and serve instant matches from it.

``crm_index`` is partitioned by market and region and sorted by area, so a request reads only nearby
records and the partition count stays bounded regardless of the number of towns. The companion table
``crm_versions`` stores the latest listing of every record, including deleted and excluded ones,
so a late-arriving older version cannot overwrite a newer one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlink.functions import row_ids
from leadlink.operators import inputs, instant, listings
from leadlink.operators.listings import LEAD_KEY
from leadlink.operators.preprocess import prepare_sides
from leadlink.operators.skew import broadcast_join_if_small, lookup
from leadlink.plans.steps import PipelineSteps
from leadlink.session import materialize, release_materialized, create_scratch_dir
from leadlink.settings import CRM_SOURCE, LINEAR_MODEL_VERSION, RIGHT
from leadlink.sources import outputs
from leadlink.sources.warehouse import INPUT_SCHEMAS

DEFAULT_FIRST_LOAD = date(2024, 9, 1)


def build_crm_index(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    loaded_before: date | None = None,
) -> DataFrame:
    """Rebuild and return ``crm_index`` from all CRM listings, or only those loaded before ``loaded_before``."""
    steps = PipelineSteps(spark, data_dir)
    latest_versions = listings.get_current_versions(
        _filter_crm_listings(steps.table("listings"), None, loaded_before)
    )
    versions = outputs.CRM_VERSIONS.at(spark, output_dir).overwrite(latest_versions)
    return (
        outputs.CRM_INDEX.at(spark, output_dir)
        .overwrite(_prepare_index_rows(steps, versions.read()))
        .read()
        .drop("area")
    )


def apply_crm_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    load_path: str | None = None,
    loaded_from: date | None = None,
    loaded_before: date | None = None,
) -> DataFrame:
    """Upsert an incremental load into ``crm_index`` and return the index. Only affected records are preprocessed.

    The load is read from Parquet at ``load_path``, or from ``listings``, and filtered to ``[loaded_from, loaded_before)``.
    Loads are idempotent and can be applied in any order. An interrupted load must be rerun.
    """
    steps = PipelineSteps(spark, data_dir)
    specs = (outputs.CRM_VERSIONS, outputs.CRM_INDEX)
    versions, index = (
        spec.stored(spark, f"{output_dir}/{spec.name}").recover() for spec in specs
    )
    feed = (
        spark.read.schema(INPUT_SCHEMAS["listings"]).parquet(load_path)
        if load_path
        else steps.table("listings")
    )
    incoming = _filter_crm_listings(feed, loaded_from, loaded_before)
    existing = lookup(
        versions.read(), incoming.select(*LEAD_KEY).distinct(), LEAD_KEY, "left_semi"
    )
    updates = materialize(
        listings.get_current_versions(incoming.unionByName(existing)), "named"
    )
    # Write versions before the index, so any later load containing a record preprocesses its latest version.
    versions.upsert(updates)

    market_keys = broadcast_join_if_small(
        updates.select(*LEAD_KEY),
        steps.feeds(RIGHT),
        ["country_iso", "lead_source"],
        "inner",
    )
    affected_ids = market_keys.select(row_ids.pack(*row_ids.ID_FIELDS).alias("row_id"))
    index.upsert(
        _prepare_index_rows(steps, updates),
        clear=index.read().join(affected_ids, "row_id", "left_semi"),
    )
    release_materialized(updates)
    return index.read().drop("area")


def instant_match(
    spark: SparkSession,
    data_dir: str,
    *,
    index_in: str | None = None,
    model_version: str = LINEAR_MODEL_VERSION,
) -> DataFrame:
    """Match each valid audit sheet line to the most likely nearby CRM record.

    ``index_in`` is the output directory of ``build_crm_index``. If omitted, the records near the requests are
    preprocessed on demand.
    """
    steps = PipelineSteps(spark, data_dir)
    return build_matcher(steps, model_version, index_in)(steps.claims()).select(
        "line_id", *instant.RESPONSE_COLUMNS
    )


def match_one(
    spark: SparkSession,
    data_dir: str,
    *,
    market: str,
    name: str,
    latitude: float,
    longitude: float,
    address: str | None = None,
    phone: str | None = None,
    index_in: str | None = None,
    model_version: str = LINEAR_MODEL_VERSION,
) -> DataFrame:
    """Match a single request using the same logic as ``instant_match`` and return one row."""
    request = (0, market, name, address, phone, float(latitude), float(longitude))
    matcher = build_matcher(
        PipelineSteps(spark, data_dir, [market]), model_version, index_in
    )
    return matcher(spark.createDataFrame([request], instant.REQUEST_SCHEMA)).select(
        *instant.RESPONSE_COLUMNS
    )


def crm_index_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load: date = DEFAULT_FIRST_LOAD,
    loads: int = 3,
    days_per_load: int = 10,
    model_version: str = LINEAR_MODEL_VERSION,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the index from listings before ``first_load``, load the rest incrementally and report on each record.

    The last load includes all remaining listings. The report shows how each record changed and how
    many audit sheet requests now match it.
    """
    steps = PipelineSteps(spark, data_dir)
    output_dir = output_dir or create_scratch_dir(spark)
    if min(loads, days_per_load) < 1:
        raise ValueError("there must be at least one load of at least one day")
    steps.require_models(model_version)
    before = materialize(
        build_crm_index(
            spark, data_dir, output_dir=output_dir, loaded_before=first_load
        ),
        "before",
    )
    start_dates = [first_load + timedelta(i * days_per_load) for i in range(loads)]
    for start, end in zip(start_dates, [*start_dates[1:], None], strict=True):
        after = apply_crm_load(
            spark, data_dir, output_dir=output_dir, loaded_from=start, loaded_before=end
        )
    matches = instant_match(
        spark, data_dir, index_in=output_dir, model_version=model_version
    )
    return instant.diff_records(before, after, matches)


def build_matcher(
    steps: PipelineSteps, model_version: str, index_in: str | None
) -> Callable[[DataFrame], DataFrame]:
    """Bind ``instant.match_requests`` to the loaded models. Without an index, every call scans the CRM listings."""
    steps.require_models(model_version)
    if index_in is None:
        load_records = partial(_prepare_records_in_areas, steps)
    else:
        index = outputs.CRM_INDEX.stored(
            steps.spark, f"{index_in}/{outputs.CRM_INDEX.name}"
        )
        load_records = partial(instant.indexed_in, index.read)
    market_settings = steps.table("markets")
    models = steps.models(model_version)
    return lambda requests: instant.match_requests(
        requests, load_records, market_settings, models
    )


def build_temp_index(steps: PipelineSteps) -> str:
    """Build an index that lasts until Spark stops and return its directory. It does not support incremental loads."""
    index_dir = create_scratch_dir(steps.spark)
    geocoded_records = steps.prepared(RIGHT).filter(F.isnotnull("lat"))
    outputs.CRM_INDEX.at(steps.spark, index_dir).create(
        instant.build_index_rows(geocoded_records)
    )
    return index_dir


def _prepare_records_in_areas(steps: PipelineSteps, areas: Iterable[str]) -> DataFrame:
    return materialize(
        prepare_sides(
            instant.filter_by_areas(steps.inputs(RIGHT), areas), steps.table("markets")
        ),
        "records",
    )


def _filter_crm_listings(
    feed: DataFrame, loaded_from: date | None, loaded_before: date | None
) -> DataFrame:
    rows = feed.filter(F.col("lead_source") == CRM_SOURCE)
    rows = (
        rows
        if loaded_from is None
        else rows.filter(F.col("report_date") >= loaded_from)
    )
    return (
        rows
        if loaded_before is None
        else rows.filter(F.col("report_date") < loaded_before)
    )


def _prepare_index_rows(steps: PipelineSteps, versions: DataFrame) -> DataFrame:
    input_rows = inputs.build_input_rows(steps.screened(RIGHT, feed=versions))
    return instant.build_index_rows(prepare_sides(input_rows, steps.table("markets")))
