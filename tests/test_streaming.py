"""Streaming jobs match the batch results regardless of interruptions or when rows arrive."""

from __future__ import annotations

import shutil
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from leadlink.sources import outputs
from leadlink.sources.tables import Table
from leadlink.sources.warehouse import INPUT_SCHEMAS
from leadlink.streaming import jobs, jobs_sql
from tests.helpers import assert_same_rows, shorten_row_ids, read_arrow_table
from tests.small_town import DAY, score

STREAMED_TABLES = {
    "stream_listing_upsert": "listings",
    "stream_instant_match": "audit_lines",
    "stream_best_match": "pair_scores",
    "stream_score_monitor": "pair_scores",
    "stream_rival_presence": "rival_sightings",
}


@pytest.mark.parametrize(("name", "streamed"), STREAMED_TABLES.items())
def test_stream_resumes_after_failure_and_ingests_new_files(
    spark, awkward_dir, duck, tmp_path, out, name, streamed
):
    job = getattr(jobs, name)
    data_dir = str(tmp_path / "tables")
    shutil.copytree(
        awkward_dir, data_dir, ignore=shutil.ignore_patterns(f"{streamed}.parquet")
    )
    source_dir = Path(data_dir, f"{streamed}.parquet")
    rows = read_arrow_table(awkward_dir, streamed)
    source_dir.mkdir()
    pq.write_table(rows[: len(rows) // 2], source_dir / "first.parquet")

    original_insert = Table._insert

    def insert_then_fail(table, *args):
        result = original_insert(table, *args)
        if table.path.startswith(out):
            raise RuntimeError("stopped after the write and before the checkpoint")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after"
    ):
        patch.setattr(Table, "_insert", insert_then_fail)
        job(spark, data_dir, output_dir=out)
    pq.write_table(rows[len(rows) // 2 :], source_dir / "second.parquet")
    assert_same_rows(
        job(spark, data_dir, output_dir=out), duck.sql(getattr(jobs_sql, name.upper()))
    )


@pytest.mark.parametrize(("name", "streamed"), STREAMED_TABLES.items())
def test_single_file_source_ingests_appended_rows_and_rejects_deletions(
    spark, awkward_dir, duck, tmp_path, out, name, streamed
):
    job = getattr(jobs, name)
    data_dir = str(shutil.copytree(awkward_dir, tmp_path / "tables"))
    source_file = Path(data_dir, f"{streamed}.parquet")
    rows = read_arrow_table(awkward_dir, streamed)
    for size in (len(rows) // 2, len(rows)):
        pq.write_table(rows[:size], source_file)
        result = job(spark, data_dir, batches=1, output_dir=out)
    assert_same_rows(result, duck.sql(getattr(jobs_sql, name.upper())))

    pq.write_table(rows[1:], source_file)
    with pytest.raises(ValueError, match="lost rows"):
        job(spark, data_dir, output_dir=out)


def score_row(number: int, lead: int) -> dict:
    return score(number, str(lead), str(number % 2), number % 3 % 2, 0.75)


def sighting_row(number: int, restaurant: int) -> dict:
    return {
        "rival_rest_id": str(restaurant),
        "location_id": number,
        "ingestion_date": DAY,
    }


def write_input_file(data_dir: Path, table: str, name: str, rows: list[dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table]))
    (data_dir / f"{table}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        data_dir / f"{table}.parquet" / f"{name}.parquet",
    )


def collect_stage_metrics(spark, action) -> list:
    """Run the action and return the metrics of every stage it triggers."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    job_infos = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, context.dagScheduler().numTotalJobs()),
    )
    stage_ids = {stage_id for job in job_infos for stage_id in job.stageIds}
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_input_records(spark, action) -> int:
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


@pytest.mark.parametrize(
    ("name", "row"),
    [("stream_best_match", score_row), ("stream_rival_presence", sighting_row)],
)
def test_records_read_per_batch_do_not_grow_with_history(
    spark, town, tmp_path, out, name, row
):
    table = STREAMED_TABLES[name]
    ids = count()
    read_counts = []
    data_dir = shutil.copytree(
        town, tmp_path / "tables", ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    small_batch_keys = range(0, 200, 4)
    for batch_id, keys in enumerate(
        [range(200), small_batch_keys, range(200, 2_000), small_batch_keys]
    ):
        write_input_file(
            data_dir, table, str(batch_id), [row(next(ids), key) for key in keys]
        )
        read_counts.append(
            count_input_records(
                spark,
                lambda: getattr(jobs, name)(
                    spark, str(data_dir), batches=1, output_dir=out
                ),
            )
        )
    assert 0 < read_counts[3] <= 1.1 * read_counts[1]


def test_best_match_falls_back_to_next_pair_when_top_scores_drop(
    spark, town, tmp_path, out
):
    data_dir = shutil.copytree(
        town, tmp_path / "tables", ignore=shutil.ignore_patterns("pair_scores.parquet")
    )
    late_score = score(600, "hot", "G0", 1, 1.0)
    batches = [
        ([score(i, "hot", f"G{i}", 1, i / 300, day=2) for i in range(300)], 299),
        (
            [score(300 + i, "hot", f"G{i}", i % 2, 0.1, day=3) for i in range(200, 300)]
            + [late_score],
            199,
        ),
        ([score(700 + i, "hot", f"G{i}", 0, 0.9, day=4) for i in range(300)] * 2, None),
    ]
    for batch_id, (rows, best_index) in enumerate(batches):
        write_input_file(data_dir, "pair_scores", str(batch_id), rows)
        expected_match = (
            (f"G{best_index}", "unknown", best_index / 300)
            if best_index
            else (None, "no_match", None)
        )
        result = jobs.stream_best_match(spark, str(data_dir), batches=1, output_dir=out)
        assert_same_rows(shorten_row_ids(result), [("hot", *expected_match, 300)])


def test_best_match_stream_uses_native_state_operator(
    spark, town, tmp_path, out, monkeypatch
):
    data_dir = shutil.copytree(
        town, tmp_path / "tables", ignore=shutil.ignore_patterns("pair_scores.parquet")
    )
    write_input_file(
        data_dir,
        "pair_scores",
        "only",
        [score(1, "a", "G", 1, 0.9), score(2, "a", "H", 0, 0.9)],
    )
    queries = []
    original_start = DataStreamWriter.start
    monkeypatch.setattr(
        DataStreamWriter,
        "start",
        lambda writer: queries.append(original_start(writer)) or queries[-1],
    )
    result = jobs.stream_best_match(spark, str(data_dir), batches=1, output_dir=out)
    assert_same_rows(shorten_row_ids(result), [("a", "G", "unknown", 0.9, 2)])
    assert [state.operatorName for state in queries[0].lastProgress.stateOperators] == [
        "stateStoreSave"
    ]


def test_scores_are_deduplicated_before_shuffle_and_across_batches(
    spark, town, tmp_path, out
):
    data_dir = shutil.copytree(
        town, tmp_path / "tables", ignore=shutil.ignore_patterns("pair_scores.parquet")
    )
    invalid = score(1, "a", "G", 1, 7.0)
    duplicate = score(2, "a", "G", 1, 0.9)
    rejected = score(3, "b", "G", 0, 0.7)
    batches = [
        ([invalid], (1, 1, 0, None)),
        ([duplicate] * 20_000, (2, 1, 1, 0.9)),
        ([duplicate, invalid], (2, 1, 1, 0.9)),
        ([rejected, duplicate], (3, 1, 1, 0.6)),
    ]
    for batch_id, (rows, expected) in enumerate(batches):
        write_input_file(data_dir, "pair_scores", str(batch_id), rows)
        stages = collect_stage_metrics(
            spark,
            lambda: jobs.stream_score_monitor(
                spark, str(data_dir), batches=1, output_dir=out
            ),
        )
        assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 20
        daily_df = outputs.DAILY_SCORES.at(spark, out).read()
        assert_same_rows(
            daily_df.select("n_scores", "n_unusable", "n_accepted", "mean_match_prob"),
            [expected],
        )


def test_single_file_is_streamed_in_batches_exactly_once(spark, awkward_dir, duck, out):
    original_conf = spark.conf.getAll
    for _ in range(2):
        jobs.stream_listing_upsert(spark, awkward_dir, batches=2, output_dir=out)
    quarantine = outputs.QUARANTINED_FEED.at(spark, out)
    assert [quarantine.has_label(f"batch-{batch_id}") for batch_id in range(3)] == [
        True,
        True,
        False,
    ]
    null_key_rows = (
        duck.table("listings")
        .filter("country_iso || lead_provider || lead_id IS NULL")
        .select("listing_id")
    )
    assert_same_rows(quarantine.read().select("listing_id"), null_key_rows)
    assert spark.conf.getAll == original_conf
