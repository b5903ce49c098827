"""Jobs that ingest audit sheets from field staff and validate the claimed matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlink.operators import claims
from leadlink.session import materialize, run_concurrently, create_scratch_dir
from leadlink.sources import files, outputs, sheets
from leadlink.sources.warehouse import read_input


def _read_raw_lines(
    spark: SparkSession, data_dir: str, sheet_dir: str | None
) -> DataFrame:
    if sheet_dir is None:
        return read_input(spark, data_dir, "audit_lines")
    return sheets.read_sheet_folder(spark, sheet_dir)


def _load_claim_distances(
    spark: SparkSession, data_dir: str, sheet_dir: str | None
) -> DataFrame:
    valid_lines = sheets.parse_valid_lines(_read_raw_lines(spark, data_dir, sheet_dir))
    return claims.compute_claim_distances(
        valid_lines, read_input(spark, data_dir, "listings")
    )


def audit_sheet_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse and classify every sheet line from the ``audit_lines`` table or the CSV files in ``sheet_dir``.

    Valid lines are written to ``sheet_lines``, and malformed lines to ``quarantined_lines`` with their raw text.
    """
    parsed = sheets.parse_lines(_read_raw_lines(spark, data_dir, sheet_dir))
    fields = [
        name for name in outputs.SHEET_LINES.columns() if name in sheets.SHEET_FIELDS
    ]
    parsed = materialize(
        parsed.select("line_id", "line_status", *fields, "sheet_name", "csv_line"),
        "lines",
    )
    targets = {
        sheets.OK: outputs.SHEET_LINES,
        sheets.MALFORMED: outputs.QUARANTINED_LINES,
    }

    def write_lines(status: str) -> None:
        table = targets[status].at(spark, output_dir)
        table.overwrite(
            parsed.filter(F.col("line_status") == status).select(*table.columns)
        )

    run_concurrently(spark, write_lines, targets)
    return parsed.drop("sheet_name", "csv_line")


def distance_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the distance between each claimed CRM record and its lead.

    The result is also exported as CSV to a new subdirectory of ``distance_audit``.
    """
    distances = materialize(
        _load_claim_distances(spark, data_dir, sheet_dir).drop("claim_source"),
        "distances",
    )
    sheets.write_csv(
        distances,
        files.next_export_path(
            spark, f"{output_dir or create_scratch_dir(spark)}/distance_audit"
        ),
    )
    return distances


def distance_audit_summary(
    spark: SparkSession, data_dir: str, *, sheet_dir: str | None = None
) -> DataFrame:
    """Summarise the distances between claimed CRM records and their leads by source and distance band."""
    return claims.summarize_distance_bands(
        _load_claim_distances(spark, data_dir, sheet_dir)
    )


def published_lookup(
    spark: SparkSession, data_dir: str, *, sheet_dir: str | None = None
) -> DataFrame:
    """Return the published matches for each CRM record referenced in the audit sheets."""
    valid_lines = sheets.parse_valid_lines(_read_raw_lines(spark, data_dir, sheet_dir))
    return claims.get_published_for_claims(
        valid_lines, read_input(spark, data_dir, "published_matches")
    )
