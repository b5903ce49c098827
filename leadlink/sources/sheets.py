"""CSV I/O for exports and for the audit sheets in which field staff map unmatched leads to CRM records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlink.functions.columns import first_matching_case, is_true, with_computed
from leadlink.operators.ranking import with_running_total

OK = "ok"
HEADER = "header"
BLANK = "blank"
MALFORMED = "malformed"

# Sheet fields are mapped by position because header names are inconsistent.
SHEET_FIELDS = (
    "global_entity_id",
    "zone",
    "lead_source",
    "match_status",
    "vendor_name",
    "grade",
    "city",
    "address",
    "latitude",
    "longitude",
    "phone",
    "cuisines",
    "lead_id",
    "verdict",
    "outcome",
    "desk",
    "grid",
)
_COORDINATE_FIELDS = ("latitude", "longitude")

# Possessive quantifiers keep matching linear-time and avoid recursion on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(SHEET_FIELDS) - 1}}}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse raw CSV lines, adding ``line_status`` and typed ``SHEET_FIELDS`` (null unless the status is ``OK``).

    Spark's CSV reader silently repairs unescaped quotes, which would shift values into the wrong
    column. Each line is therefore validated and split with a strict regex.
    """
    line = F.col("csv_line")
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    parsed_df = with_computed(
        lines,
        {
            "fields": F.when(
                line.rlike(_LINE_PATTERN), F.transform(raw_fields, _parse_field)
            )
        },
    )
    status = first_matching_case(
        {
            BLANK: ~is_true(line != ""),
            MALFORMED: F.isnull("fields"),
            HEADER: F.get("fields", SHEET_FIELDS.index("grid")) == "GRID",
        },
        otherwise=OK,
    )
    valid_fields = F.when(F.col("line_status") == OK, F.col("fields"))
    values = {
        name: valid_fields[position] for position, name in enumerate(SHEET_FIELDS)
    }
    values |= {
        name: F.when(
            values[name].rlike(_DECIMAL_PATTERN), values[name].try_cast("double")
        )
        for name in _COORDINATE_FIELDS
    }
    return (
        parsed_df.withColumn("line_status", status).withColumns(values).drop("fields")
    )


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    return parse_lines(lines).filter(F.col("line_status") == OK)


def _parse_field(raw: Column) -> Column:
    unquoted = F.replace(
        F.substring(raw, 2, F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(raw.isin("", "null", '""', '"null"'), None)
        .when(raw.startswith('"'), unquoted)
        .otherwise(raw)
    )


def read_sheet_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines of all ``*.csv`` files in a folder, assigning sequential IDs in file and line order."""
    lines = spark.read.text(folder, pathGlobFilter="*.csv").select(
        F.col("_metadata.file_name").alias("sheet_name"),
        F.to_date("_metadata.file_modification_time").alias("received_on"),
        F.col("value").alias("csv_line"),
        F.struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
        ).alias("place"),
    )
    numbered_df = with_running_total(lines, [], ["place"], F.lit(1), "line_id")
    return numbered_df.select("line_id", "sheet_name", "received_on", "csv_line")


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV export into ``schema`` by header name, ignoring extra columns and treating ``"null"`` as null."""
    raw_df = spark.read.csv(
        path, header=True, enforceSchema=False, escape='"', multiLine=True
    )
    columns = [
        F.col(field.name).cast(field.dataType) for field in StructType.fromDDL(schema)
    ]
    return raw_df.replace(["", "null"], None).select(*columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header to a new folder. All values are quoted to preserve IDs and post codes as text."""
    df.write.csv(
        path,
        header=True,
        quoteAll=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
