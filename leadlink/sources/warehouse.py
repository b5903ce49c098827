"""Input tables and their schemas. Timestamps are in UTC and stored without a time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from leadlink.session import run_concurrently

INPUT_SCHEMAS = {
    "listings": """
        listing_id bigint, country_iso string, global_entity_id string, lead_provider string,
        lead_source string, lead_id string, lead_uuid string, sf_vendor_id string,
        restaurant_name string, restaurant_name_ascii string, restaurant_name_translated string,
        restaurant_address string, restaurant_address_translated string, restaurant_area string,
        restaurant_post_code string, restaurant_city string, phone_number string,
        restaurant_lat double, restaurant_long double, city_lat double, city_long double,
        registration_number string, report_date date, last_updated timestamp_ntz,
        is_dark_kitchen boolean, isdeleted boolean, is_correct_lat_long boolean""",
    "markets": """
        global_entity_id string, country_code string, lead_sources array<string>,
        prefer_ascii_name boolean, stop_words array<string>""",
    "crm_accounts": """
        grid__c string, global_entity_id string, account_status__c string, branch_type string,
        recordtypeid string, revenue_model__c string, special_characteristics__c string,
        translated_account_name__c string, legal_name__c string""",
    "crm_leads": "grid__c string, global_entity_id string, recordtypeid string, special_characteristics__c string",
    "record_types": "recordtypeid string, record_type string",
    "rejected_leads": "lead_id string, rejected_on date, evidence_urls string",
    "published_matches": """
        global_entity_id string, lead_provider string, lead_source string, lead_id string,
        sf_grid_id string, published_on date""",
    "pair_scores": """
        score_id bigint, left_row_id string, right_row_id string, model_name string,
        model_version string, model_type string, predicted_label int, prob double,
        scored_at timestamp_ntz""",
    "labelled_pairs": """
        pair_id bigint, source_table string, country_iso string, model_version string,
        left_row_id string, right_row_id string, left_name string, left_street string,
        left_phone_number string, left_lat double, left_lng double, left_registration_number string,
        right_name string, right_name_local string, right_name_legal string, right_street string,
        right_phone_number string, right_lat double, right_lng double,
        right_registration_number string, match_label int, labelled_on date""",
    "rival_sightings": """
        location_id bigint, rival_rest_id string, latitude double, longitude double,
        rival_name string, is_closed boolean,
        place struct<neighborhood_name: string, distance: double>, ingestion_date date""",
    "audit_lines": "line_id bigint, sheet_name string, received_on date, csv_line string",
    "model_catalogue": """
        entry_id bigint, model_type string, model_name string, model_version string,
        features string, threshold double, date_modified date, model_json string""",
}


class SchemaError(ValueError):
    """Raised when a DataFrame or stored table does not match its expected schema."""


def check_columns(
    table_name: str, actual: StructType, expected: StructType, *, allow_extra: bool
) -> None:
    """Compare schemas by column name and type, raising a single ``SchemaError`` that lists all mismatches."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    errors = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if not allow_extra:
        errors += [
            f"{name} is not declared"
            for name in actual_types
            if name not in expected_types
        ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


def input_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(input_path(data_dir, table))


def check_inputs(spark: SparkSession, data_dir: str, *tables: str) -> None:
    """Validate input table schemas, since Spark would silently read a missing column as null."""

    def validate_schema(table: str) -> None:
        stored_schema = spark.read.parquet(input_path(data_dir, table)).schema
        # Time-zone-aware timestamps are also stored in UTC and are read as timestamp_ntz.
        for field in stored_schema:
            if isinstance(field.dataType, TimestampType):
                field.dataType = TimestampNTZType()
        check_columns(
            table,
            stored_schema,
            StructType.fromDDL(INPUT_SCHEMAS[table]),
            allow_extra=True,
        )

    run_concurrently(spark, validate_schema, tables)
