"""DuckDB reference queries for the text preprocessing jobs."""

from __future__ import annotations

from leadlink.plans import sql_fragments as sql
from leadlink.plans.inputs_sql import DISTINCT_MARKETS

_DISTINCT_LISTINGS = "SELECT DISTINCT ON (listing_id) * FROM listings"

NORMALIZE_NAMES = f"""
    SELECT listing_id, name_norm, street_norm, {sql.without_stop_words("name_norm")} AS name_stop,
        {sql.without_stop_words("street_norm")} AS street_stop
    FROM (SELECT *, {sql.normalize("restaurant_name")} AS name_norm,
            {sql.normalize("restaurant_address")} AS street_norm
        FROM ({_DISTINCT_LISTINGS}) LEFT JOIN ({DISTINCT_MARKETS}) USING (global_entity_id))"""

PHONETIC_CODES = f"""
    SELECT listing_id, {sql.phonetic("name_stop")} AS name_phonetic, {sql.phonetic("street_stop")} AS street_phonetic
    FROM ({NORMALIZE_NAMES})"""

CLEAN_NAMES = rf"""
    SELECT listing_id, {sql.joined(sql.words(sql.joined("kept", "")))} AS cleaned_name,
        coalesce(len(runs) - len(kept), 0)::INT AS n_removed
    FROM (SELECT *, list_filter(runs, lambda run: list_contains(address_words, run) IS NOT TRUE) AS kept
        FROM (SELECT listing_id, regexp_extract_all(restaurant_name, '[\pL\pN_]+|[^\pL\pN_]') AS runs,
                regexp_extract_all(restaurant_address, '[\pL\pN_]+') AS address_words
            FROM ({_DISTINCT_LISTINGS})))"""

TRANSLITERATE_NAMES = f"""
    SELECT *, regexp_full_match(name_latin, '[[:ascii:]]*') AS is_ascii
    FROM (SELECT listing_id, {sql.fold_accents(sql.normalize("restaurant_name"))} AS name_latin FROM ({_DISTINCT_LISTINGS}))"""
