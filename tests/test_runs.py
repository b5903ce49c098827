"""Tests for pipeline runs and jobs that write tables: scoping, resuming and idempotency."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leadlink.plans import (
    evaluation,
    evaluation_sql,
    inputs,
    inputs_sql,
    names,
    names_sql,
    prediction,
    publishing,
    publishing_sql,
)
from leadlink.sources import outputs
from leadlink.sources.warehouse import check_inputs
from leadlink.streaming import jobs as streaming
from tests.helpers import (
    assert_same_rows,
    create_df,
    to_tuples,
    read_arrow_table,
    tables_like,
)


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (prediction.predict_matches, {"model_version": "44"}),
        (prediction.prediction_cache_refresh, {"model_version": "44"}),
        (streaming.stream_instant_match, {"model_version": "44"}),
        (prediction.plugin_features, {"features": ["shoe_size"]}),
        (inputs.build_input, {"side": "middle"}),
        (prediction.build_features, {"features": ["haversine", "left_row_id"]}),
        (prediction.predict_matches, {"thresholds": {"GEO": 0.5}}),
    ],
)
def test_unknown_option_values_raise_before_writing(
    spark, awkward_dir, out, job, options
):
    with pytest.raises(ValueError, match="unknown"):
        job(spark, awkward_dir, output_dir=out, **options)
    assert not Path(out).exists()


def test_timezone_aware_timestamps_are_read_as_utc(spark, awkward_dir, duck, tmp_path):
    data_dir = tables_like(awkward_dir, tmp_path)
    listings = read_arrow_table(awkward_dir, "listings")
    utc_timestamps = listings["last_updated"].cast(pa.timestamp("us", "UTC"))
    listings = listings.drop_columns("last_updated").append_column(
        "last_updated", utc_timestamps
    )
    pq.write_table(listings, tmp_path / "listings.parquet")
    check_inputs(spark, data_dir, "listings")
    assert_same_rows(
        inputs.build_right_input_delta(spark, data_dir),
        duck.sql(inputs_sql.BUILD_RIGHT_INPUT_DELTA),
    )


def test_existing_input_table_is_not_overwritten(spark, awkward_dir, out):
    records = inputs.build_right_input(
        spark, awkward_dir, right_source="maps", output_dir=out
    ).collect()
    assert {record.row_id.split("|")[2] for record in records} == {"maps"}
    with pytest.raises(FileExistsError):
        inputs.build_right_input(spark, awkward_dir, output_dir=out)


def test_predictions_are_appended_with_overridden_thresholds(spark, awkward_dir, out):
    outputs.MATCHED.at(spark, out).create(
        create_df(spark, [("a", "b", "XZ", "old", 1, 1.0)], outputs.MATCHED.schema)
    )
    prediction.build_features(spark, awkward_dir, output_dir=out)
    options = {
        "thresholds": {"geo": 0.0, "non-geo": 1.1},
        "model_name": "XA",
        "append": True,
        "output_dir": out,
    }
    options["features_table"] = f"{out}/features"
    predictions_df = prediction.predict_matches(spark, awkward_dir, **options).select(
        "model_name", "model_type", "predicted_label"
    )
    assert set(to_tuples(predictions_df)) == {
        ("XZ", "old", 1),
        ("XA", "geo", 1),
        ("XA", "non-geo", 0),
    }


def test_second_refresh_is_served_entirely_from_cache(spark, awkward_dir, out):
    cache = outputs.PREDICTION_CACHE.named("prediction_cache_v4").at(spark, out)
    first_run_rows = to_tuples(
        prediction.prediction_cache_refresh(spark, awkward_dir, output_dir=out)
    )
    cached_row_count = cache.read().count()
    assert_same_rows(
        prediction.prediction_cache_refresh(spark, awkward_dir, output_dir=out),
        [(*row[:-1], True) for row in first_run_rows],
    )
    assert cache.read().count() == cached_row_count


def test_scoped_postprocessing_rerun_is_idempotent(spark, awkward_dir, duck, out):
    publishing.postprocess_matches(spark, awkward_dir, output_dir=out)
    rerun_df = publishing.postprocess_matches(
        spark, awkward_dir, markets=["MA_XA"], lead_sources=["maps"], output_dir=out
    )
    assert_same_rows(rerun_df, duck.sql(publishing_sql.POSTPROCESS_MATCHES))


def test_rerun_deletes_stale_rows_for_market_without_matches(
    spark, awkward_dir, duck, tmp_path, out
):
    names.brand_match(spark, awkward_dir, output_dir=out)
    no_brands_dir = tables_like(awkward_dir, tmp_path / "later", crm_accounts=[])
    remaining_df = names.brand_match(
        spark, no_brands_dir, markets=["MA_XA"], output_dir=out
    )
    assert_same_rows(
        remaining_df,
        duck.sql(names_sql.BRAND_MATCH).filter("NOT starts_with(row_id, 'MA_XA|')"),
    )


def test_publishes_matches_from_full_run(spark, awkward_dir, duck, out):
    with pytest.raises(FileNotFoundError):
        publishing.publish_with_backup(
            spark, awkward_dir, from_run=True, output_dir=out
        )
    match_row = {
        "global_entity_id": "MA_XA",
        "lead_provider": "p",
        "lead_source": "maps",
        "lead_id": "1",
    }
    outputs.RUN_MATCHES.at(spark, out).create(
        create_df(spark, [match_row], outputs.RUN_MATCHES.schema)
    )
    publishing.publish_with_backup(spark, awkward_dir, from_run=True, output_dir=out)
    out_of_scope_rows = (
        duck.table("published_matches")
        .filter("global_entity_id != 'MA_XA' OR lead_source != 'maps'")
        .fetchall()
    )
    assert_same_rows(
        outputs.PUBLISHED.at(spark, out).read(),
        [*out_of_scope_rows, (*match_row.values(), None, date(2024, 9, 30))],
    )


def test_listings_with_null_keys_are_quarantined(spark, awkward_dir, duck, out):
    inputs.current_listings(spark, awkward_dir, output_dir=out)
    null_key_listings = (
        duck.table("listings")
        .filter("country_iso || lead_provider || lead_id IS NULL")
        .select("listing_id")
    )
    assert_same_rows(
        outputs.QUARANTINED_LISTINGS.at(spark, out).read().select("listing_id"),
        null_key_listings,
    )


def test_shop_matches_are_appended_once_per_day(spark, awkward_dir, duck, out):
    publishing.postprocess_shops(spark, awkward_dir, output_dir=out)
    history = publishing.postprocess_shops(spark, awkward_dir, output_dir=out).collect()
    assert_same_rows(history, duck.sql(publishing_sql.POSTPROCESS_SHOPS))
    next_day_df = publishing.postprocess_shops(
        spark, awkward_dir, run_date=date(2024, 10, 1), output_dir=out
    )
    assert next_day_df.count() == len(history) + sum(row.appended for row in history)


def test_model_version_registration_is_idempotent(spark, awkward_dir, duck, out):
    evaluation.catalogue_register(spark, awkward_dir, output_dir=out)
    assert_same_rows(
        evaluation.catalogue_register(spark, awkward_dir, output_dir=out),
        duck.sql(evaluation_sql.CATALOGUE_REGISTER),
    )
