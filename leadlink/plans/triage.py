"""Ad-hoc SQL over the input and result tables, with the matcher's metrics available as SQL functions."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadlink.functions.sql import register_sql_functions
from leadlink.operators.hex_grid import EDGE_KM
from leadlink.plans.steps import PipelineSteps
from leadlink.session import clone_session
from leadlink.settings import CRM_SOURCE, DEFAULT_RULES, SIDES
from leadlink.sources import catalog, outputs
from leadlink.sources.warehouse import INPUT_SCHEMAS

# Salt the join to spread skewed cells across tasks: split their leads into slices and replicate nearby records to each.
_EXCLUDED_LOOKALIKES = """
WITH settings AS (
    SELECT DISTINCT global_entity_id AS market, country_code, stop_words FROM markets
), records AS (
    SELECT pack_row_id(market, lead_provider, lead_source, lead_id) AS row_id, market, lead_id,
        without_stop_words(normalize_text(restaurant_name), stop_words) AS name_stop,
        restaurant_lat AS lat, restaurant_long AS lng, hex_cell(restaurant_lat, restaurant_long, :edge_km) AS own_cell
    FROM current_listings JOIN settings ON country_code = country_iso
    WHERE lead_source = :crm_source
), leads AS (
    SELECT row_id, market, without_stop_words(normalize_text(name), stop_words) AS name_stop,
        lat, lng, hex_cell(lat, lng, :edge_km) AS cell
    FROM left_input JOIN settings ON market = global_entity_id
), cells AS (
    SELECT market, cell, ceil(count(*) / :leads_per_slice) AS n_slices FROM leads GROUP BY market, cell
), sliced_leads AS (
    SELECT *, pmod(hash(row_id), n_slices) AS slice FROM leads JOIN cells USING (market, cell)
), around_excluded AS (
    SELECT * FROM (SELECT * FROM records ANTI JOIN right_input USING (row_id)), LATERAL hex_disk(own_cell, :rings)
), sliced_records AS (
    SELECT *, explode(sequence(0, n_slices - 1)) AS slice FROM around_excluded JOIN cells USING (market, cell)
), pairs AS (
    SELECT l.row_id AS left_row_id, r.row_id AS right_row_id, lead_source_of(l.row_id) AS lead_source,
        r.lead_id AS sf_grid_id, token_set_score(l.name_stop, r.name_stop) AS name_score,
        haversine_km(l.lat, l.lng, r.lat, r.lng) AS distance_km
    FROM (SELECT /*+ REPARTITION(market, cell, slice) */ * FROM sliced_leads) l
    JOIN sliced_records r USING (market, cell, slice)
)
SELECT * FROM pairs WHERE name_score >= :threshold
"""


def run_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    sql: str,
    parameters: Mapping[str, str] | None = None,
    results_in: str | None = None,
) -> DataFrame:
    """Run an ad-hoc SQL query with ``:name`` parameter markers and the matcher's functions registered.

    The query can reference any input table, ``current_listings``, ``left_input``, ``right_input`` and the
    result tables in the ``results_in`` directory. See ``functions.sql`` for the functions. Parameters may be
    of any primitive type. They are bound as values and never parsed as SQL, and a missing one raises an error.
    The query runs in an isolated session, so the caller's views and functions are unaffected.
    """
    session = clone_session(spark)
    steps = PipelineSteps(session, data_dir)
    table_loaders = {name: partial(steps.table, name) for name in INPUT_SCHEMAS}
    table_loaders |= {
        f"{side}_input": lambda side=side: steps.inputs(side).drop("side")
        for side in SIDES
    }
    table_loaders["current_listings"] = steps.current_listings
    # Load only the tables whose names appear in the query, so the others need not exist.
    for name in table_loaders.keys() & re.findall(r"\w+", sql.lower()):
        table_loaders[name]().createTempView(name)
    if results_in:
        session.catalog.setCurrentDatabase(catalog.register_tables(session, results_in))
    register_sql_functions(session)
    return session.sql(sql, args=dict(parameters or {}))


def sql_triage_excluded_records(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = DEFAULT_RULES.name_threshold,
    edge_km: float = EDGE_KM["street"],
    rings: int = 2,
    leads_per_slice: int = 500,
    output_dir: str | None = None,
) -> DataFrame:
    """Find leads similar to a nearby CRM record excluded by the input rules, and write ``excluded_lookalikes``.

    These leads appear new even though they exist in the CRM. Nearby means within ``rings`` rings of hex cells.
    ``leads_per_slice`` only controls the salting of skewed cells and does not affect the result.
    """
    if min(edge_km, leads_per_slice) <= 0 or rings < 0:
        raise ValueError(
            "cells and slices need a positive size, and the number of rings cannot be negative"
        )
    parameters = {
        "threshold": threshold,
        "edge_km": edge_km,
        "rings": rings,
        "leads_per_slice": leads_per_slice,
    }
    pairs_df = run_sql(
        spark,
        data_dir,
        sql=_EXCLUDED_LOOKALIKES,
        parameters={**parameters, "crm_source": CRM_SOURCE},
    )
    return outputs.EXCLUDED_LOOKALIKES.at(spark, output_dir).overwrite(pairs_df).read()
