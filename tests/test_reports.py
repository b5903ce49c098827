"""Tests for audit sheet CSV ingestion and export, and for the accuracy of approximate reports."""

from __future__ import annotations

import csv
from pathlib import Path
from leadlink.plans import audits, audits_sql
from leadlink.plans.evaluation import approx_score_quantiles
from leadlink.plans.profiling import approx_source_coverage
from leadlink.plans.profiling_sql import EXACT_SOURCE_COVERAGE
from leadlink.sources import outputs
from tests.awkward_tables import RUN_DAY, make_sheet_line
from tests.helpers import assert_same_rows, connect_duckdb, tables_like


def test_ingest_stores_valid_lines_and_quarantines_malformed_lines(
    spark, awkward_dir, duck, out
):
    audits.audit_sheet_ingest(spark, awkward_dir, output_dir=out)
    assert_same_rows(
        outputs.SHEET_LINES.at(spark, out).read(),
        duck.sql(f"SELECT * EXCLUDE (line_status) FROM ({audits_sql.VALID_LINES})"),
    )
    malformed_sql = f"""SELECT line_id, sheet_name, csv_line
        FROM audit_lines JOIN ({audits_sql.AUDIT_SHEET_INGEST}) USING (line_id) WHERE line_status = 'malformed'"""
    assert_same_rows(
        outputs.QUARANTINED_LINES.at(spark, out).read(), duck.sql(malformed_sql)
    )


def test_distance_audit_reads_and_writes_csv_files(spark, awkward_dir, tmp_path, out):
    # Synthetic CRM record and audit sheets. One sheet has a deliberately truncated line.
    record = {
        "listing_id": 1,
        "country_iso": "XA",
        "lead_provider": "p",
        "lead_source": "crm",
        "lead_id": "007",
    }
    record |= {"restaurant_name": ' Say "hi", \\', "restaurant_post_code": "00100"}
    record |= {"restaurant_lat": 1.0, "restaurant_long": 2.0}
    sheet_dir = tmp_path / "sheets"
    sheet_dir.mkdir()
    header = make_sheet_line(name=" Vendor name\\", grid="GRID")
    (sheet_dir / "b.csv").write_text(f"{header}\n{make_sheet_line(grid='7')}\n")
    (sheet_dir / "a.csv").write_text(
        f"{header}\r\ncut,short\r\n{make_sheet_line('x', '1.0', '2', grid='007')}\r\n"
    )
    (sheet_dir / "notes.txt").write_text(make_sheet_line(grid="007"))

    data_dir = tables_like(awkward_dir, tmp_path / "tables", listings=[record])
    result_df = audits.distance_audit(
        spark, data_dir, sheet_dir=str(sheet_dir), output_dir=out
    )
    assert_same_rows(
        result_df.select("line_id", "grid", "haversine_distance"),
        [(3, "007", 0.0), (5, "7", None)],
    )
    exported_rows = [
        row
        for path in Path(out, "distance_audit").glob("*/*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    (matched_row,) = (row for row in exported_rows if row["listing_id"])
    assert (matched_row["grid"], matched_row["restaurant_post_code"]) == (
        "007",
        "00100",
    )
    assert matched_row["restaurant_name"] == record["restaurant_name"]


def test_coverage_estimates_are_within_five_percent(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    exact = {
        row[:3]: row[3:]
        for row in connect_duckdb(data_dir).sql(EXACT_SOURCE_COVERAGE).fetchall()
    }
    estimated = {
        row[:3]: row[3:] for row in approx_source_coverage(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert all(
            abs(estimate - count) <= max(0.05 * count, 2)
            for estimate, count in zip(estimated[key], counts, strict=True)
        )


def test_coverage_counts_empty_strings_but_not_nulls(spark, awkward_dir, tmp_path):
    listings = [
        {"listing_id": 1, "lead_source": "maps", "lead_id": "", "report_date": RUN_DAY}
    ] * 2
    result_df = approx_source_coverage(
        spark, tables_like(awkward_dir, tmp_path, listings=listings)
    )
    assert_same_rows(
        result_df, [("maps", "2024-09", 2, 1, 0), ("maps", "all", 2, 1, 0)]
    )
