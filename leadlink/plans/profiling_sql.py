"""DuckDB reference queries for the data quality jobs."""

from __future__ import annotations

from leadlink.plans import sql_fragments as sql
from leadlink.plans.inputs_sql import CURRENT_VERSIONS
from leadlink.sources.warehouse import INPUT_SCHEMAS

PROFILE_LISTINGS = " UNION ALL ".join(
    f"""
    SELECT lead_source, '{col_name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
        count({col_name}) AS n_filled, count(*) FILTER (len({sql.words(f"{col_name}::VARCHAR")}) = 0) AS n_blank,
        n_filled / n_rows AS filled_share
    FROM listings GROUP BY lead_source"""
    for col_name, data_type in map(str.split, INPUT_SCHEMAS["listings"].split(","))
)

SHARED_PHONE_NUMBERS = f"""
    SELECT phone_digits, count(DISTINCT {sql.normalize("restaurant_name")}) AS n_names, count(*) AS n_leads,
        count(*) FILTER (lead_source = 'crm') AS n_crm, count(DISTINCT country_iso) AS n_countries,
        first(lead_source ORDER BY n_of_source DESC, lead_source) AS top_source
    FROM (SELECT *, {sql.extract_digits("phone_number")} AS phone_digits,
            count(*) OVER (PARTITION BY phone_digits, lead_source) AS n_of_source
        FROM ({CURRENT_VERSIONS}))
    WHERE phone_digits IS NOT NULL GROUP BY phone_digits HAVING n_names >= 5"""

# Exact values of the counts that the approximate coverage report estimates.
EXACT_SOURCE_COVERAGE = """
    SELECT lead_source, report_month, count(*) AS n_rows, count(DISTINCT lead_id) AS n_leads,
        count(DISTINCT phone_number) AS n_phones
    FROM (SELECT *, unnest([strftime(report_date, '%Y-%m'), 'all']) AS report_month FROM listings) GROUP BY ALL"""

EVIDENCE_URL_LIST = f"""
    SELECT lead_id, url, count(*) AS n_mentions, min(rejected_on) AS first_rejected_on
    FROM (SELECT *, unnest({sql.words("evidence_urls")}) AS url FROM rejected_leads)
    WHERE lead_id IS NOT NULL GROUP BY ALL"""
