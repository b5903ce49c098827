"""Build input tables covering the edge cases that their data contracts allow.

All names, numbers and deliberately malformed lines below are synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from pathlib import Path

from leadlink.sources.warehouse import INPUT_SCHEMAS
from tests.helpers import read_arrow_table, tables_like

NON_NULL_COLUMNS = {
    "listings": {"listing_id", "lead_source", "report_date"},
    "crm_accounts": {"grid__c"},
    "crm_leads": {"grid__c"},
    "rejected_leads": set(),
    "published_matches": {"global_entity_id", "lead_source", "published_on"},
    "pair_scores": {"score_id", "left_row_id", "right_row_id", "scored_at"},
    "labelled_pairs": {"pair_id", "left_row_id", "right_row_id", "source_table"},
    "rival_sightings": {"location_id", "ingestion_date"},
    "audit_lines": {"line_id", "sheet_name", "received_on"},
}
TABLES_WITHOUT_DUPLICATES = {"labelled_pairs", "audit_lines"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t 　",
    "-",
    "́",
    "Cafe",
    "İSTANBUL Straße ǅ",
    "ΟΔΟΣ Ærø Łódź",
    "Café Café (Tirel)",
    "🍕 𠀋𠀌 𝒜b",
    " 맛있는 Grill ß ",
    "a|b %7C .* \\ [x] under_score",
    "ashcraft tymczak pfister honeyman why",
    "line\nbreak  twice twice",
    " ".join(f"w{i % 90}" for i in range(500)),
]
EDGE_CASE_POINTS = [
    (None, None),
    (10.0, None),
    (math.nan, 5.0),
    (math.inf, 0.0),
    (91.0, 0.0),
    (0.0, 181.0),
    (0.0, -0.0),
]
# Two towns spanning the antimeridian, one at the North Pole, and two just under 40 km apart.
TOWN_CENTRES = [
    (-17.0, 179.995),
    (70.0, -179.99),
    (89.99, 20.0),
    (30.0, 60.0),
    (30.35, 60.0),
]
REGISTRATIONS = [None, None, "", " ; ", "1;2", "2;2;1", "1; 2", "01"]
MARKET, RUN_DAY = "MA_XA", date(2024, 9, 30)


def build_edge_case_tables(source_dir: Path, output_dir: Path) -> None:
    rng = random.Random(7)
    tables = {
        name: read_arrow_table(source_dir, name).to_pylist() for name in INPUT_SCHEMAS
    }
    leads, crm_records = _add_town_listings(tables, rng)
    _add_history(tables, rng, leads, crm_records)
    _add_audit_lines(tables, rng, leads, crm_records)
    _add_models(tables["model_catalogue"])
    for name, non_null_columns in NON_NULL_COLUMNS.items():
        rows = [
            {
                column: (
                    None
                    if column not in non_null_columns and rng.random() < 0.02
                    else row[column]
                )
                for column in row
            }
            for row in tables[name]
        ]
        duplicates = (
            []
            if name in TABLES_WITHOUT_DUPLICATES
            else rng.sample(rows, len(rows) // 10)
        )
        tables[name] = rng.sample(rows + duplicates, len(rows + duplicates))
    tables_like(source_dir, output_dir, **tables)


def random_short_name(rng: random.Random) -> str:
    """Generate a name from a small alphabet, so that many pairs score close to any similarity threshold."""
    return " ".join(
        "".join(rng.choices("abéd", k=rng.randint(1, 5)))
        for _ in range(rng.randint(1, 3))
    )


def _random_text(rng: random.Random) -> str | None:
    return rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.3 else random_short_name(rng)


def _random_point_near(
    centre: tuple[float, float], rng: random.Random
) -> tuple[float, float]:
    lat = min(centre[0] + rng.uniform(-0.015, 0.015), 90.0)
    lng = centre[1] + rng.uniform(-0.015, 0.015) / math.cos(math.radians(centre[0]))
    return lat, (lng + 180) % 360 - 180


def _row_id(listing: dict) -> str:
    escaped = listing["lead_id"].replace("%", "%25").replace("|", "%7C")
    return f"{MARKET}|test|{listing['lead_source']}|{escaped}"


def _add_town_listings(
    tables: dict, rng: random.Random
) -> tuple[list[dict], list[dict]]:
    listings = []
    for i in range(240):
        centre = TOWN_CENTRES[i % len(TOWN_CENTRES)]
        lat, lng = (
            rng.choice(EDGE_CASE_POINTS)
            if rng.random() < 0.2
            else _random_point_near(centre, rng)
        )
        listing = {
            "listing_id": 1_000_000 + i,
            "country_iso": "XA",
            "global_entity_id": MARKET,
            "lead_provider": "test",
            "lead_source": rng.choice(["crm", "crm", "maps", "rival_a", "shop_atlas"]),
            "lead_id": rng.choice(["", "a|b", "%7C", "%", "é", "𠀋", "￮"]) + str(i),
            "restaurant_name": _random_text(rng),
            "restaurant_name_translated": rng.choice([None, None, _random_text(rng)]),
            "restaurant_address": _random_text(rng),
            "phone_number": rng.choice(
                [None, "n/a", "+0 (1) 1", "011", f"555{i}", f"556{i}"]
            ),
            "restaurant_lat": lat,
            "restaurant_long": lng,
            "city_lat": centre[0],
            "city_long": centre[1],
            "registration_number": rng.choice(REGISTRATIONS),
            "report_date": RUN_DAY,
            "last_updated": rng.choice(
                [None, datetime(2024, 9, 28, 23, 59, 59), datetime(2024, 9, 29)]
            ),
        }
        listings.append(listing)
    tables["listings"] += listings
    crm_records = [listing for listing in listings if listing["lead_source"] == "crm"]
    tables["crm_accounts"] += [
        {
            "grid__c": record["lead_id"],
            "global_entity_id": rng.choice([MARKET, MARKET, MARKET, "MA_XB"]),
            "account_status__c": rng.choice(["Active", "active", None]),
            "branch_type": rng.choice(
                [None, None, "Branch - Main", "Branch - Main", "Brand"]
            ),
            "translated_account_name__c": rng.choice([None, _random_text(rng)]),
            "legal_name__c": rng.choice([None, _random_text(rng)]),
        }
        for record in crm_records[::2]
    ]
    tables["crm_leads"] += [
        {"grid__c": record["lead_id"], "global_entity_id": MARKET}
        for record in crm_records[::3]
    ]
    return [
        listing for listing in listings if listing["lead_source"] != "crm"
    ], crm_records


def _add_history(
    tables: dict, rng: random.Random, leads: list[dict], crm_records: list[dict]
) -> None:
    for i in range(700):
        lead, record = rng.choice(leads[:40]), rng.choice(crm_records[:15])
        ids = {
            "left_row_id": rng.choice(
                [_row_id(lead)] * 20 + ["a|b|c", "|||", "a|b|c|%7c%"]
            ),
            "right_row_id": rng.choice([_row_id(record)] * 20 + ["a|b|c", "a|b|c|d|e"]),
        }
        score = {
            "score_id": 1_000_000 + i,
            "model_name": "XA",
            "model_version": rng.choice("45"),
            "model_type": rng.choice(["geo", "non-geo"]),
            "predicted_label": rng.choice([0, 0, 1, 1, 1, 2]),
            "prob": rng.choice([0.0, 0.3, 0.55, 0.7, 0.9, 0.9, 1.0, 1.1, math.nan]),
            "scored_at": datetime(2024, 9, rng.randint(28, 30), rng.choice([0, 23])),
        }
        tables["pair_scores"].append(ids | score)
        if i % 2:
            label_fields = {
                "pair_id": 1_000_000 + i,
                "source_table": rng.choice(
                    ["a.b.legacy_1", "legacy", "legacy_x.new", ""]
                ),
                "country_iso": "XA",
                "model_version": rng.choice("34"),
                "right_name_legal": _random_text(rng),
                "match_label": rng.choice([0, 1, 1, -1]),
                "labelled_on": rng.choice(
                    [None, date(2023, 12, 31), date(2024, 1, 1), RUN_DAY]
                ),
            }
            tables["labelled_pairs"].append(
                ids
                | label_fields
                | _labelled_side_fields("left", lead)
                | _labelled_side_fields("right", record)
            )
    for lead in leads:
        lead_key = {
            name: lead[name]
            for name in ("global_entity_id", "lead_provider", "lead_source", "lead_id")
        }
        for grid in rng.sample(
            [None, None, "", rng.choice(crm_records)["lead_id"]], rng.randint(0, 2)
        ):
            tables["published_matches"].append(
                lead_key | {"sf_grid_id": grid, "published_on": RUN_DAY}
            )
        for _ in range(rng.randint(1, 9)):
            lat, lng = _random_point_near((lead["city_lat"], lead["city_long"]), rng)
            distance = rng.choice(
                [rng.uniform(0, 3)] * 10 + [0.0, -1.0, math.nan, math.inf, 30_000.0]
            )
            sighting = {
                "location_id": rng.randint(1, 4),
                "rival_rest_id": lead["lead_id"],
                "latitude": lat,
                "longitude": lng,
                "is_closed": rng.choice([None, True, False]),
                "place": {"distance": distance},
                "ingestion_date": rng.choice(
                    [RUN_DAY, RUN_DAY, RUN_DAY, date(2024, 9, 25)]
                ),
            }
            tables["rival_sightings"].append(sighting)
    tables["rejected_leads"] += [
        {"lead_id": "x", "evidence_urls": text} for text in EDGE_CASE_TEXTS
    ]


def _labelled_side_fields(side: str, listing: dict) -> dict:
    column_mapping = {
        "name": "restaurant_name",
        "street": "restaurant_address",
        "phone_number": "phone_number",
        "lat": "restaurant_lat",
        "lng": "restaurant_long",
        "registration_number": "registration_number",
    }
    return {
        f"{side}_{name}": listing[source_column]
        for name, source_column in column_mapping.items()
    }


def make_sheet_line(
    name="", latitude="", longitude="", lead_id="", grid="", source="maps"
) -> str:
    return f"{MARKET},,{source},,{name},null,,,{latitude},{longitude},011,,{lead_id},,,,{grid}"


def _add_audit_lines(
    tables: dict, rng: random.Random, leads: list[dict], crm_records: list[dict]
) -> None:
    lines = [
        None,
        "",
        " ",
        "," * 16,
        "," * 17,
        make_sheet_line(grid='"GRID"'),
        make_sheet_line(grid="GRID "),
    ]
    lines += [
        make_sheet_line(name)
        for name in (
            'a"b',
            '"a"b',
            '"a,""b""\\"',
            '"null"',
            '""',
            '"' + 'x""' * 20_000 + '"',
        )
    ]
    lines += [
        make_sheet_line(latitude=raw_lat, longitude="1")
        for raw_lat in ("1e1", "1.", " 1", "NaN", "-0", "٣", "95")
    ]
    for lead in leads[:60]:
        lat, lng = _random_point_near((lead["city_lat"], lead["city_long"]), rng)
        grid = rng.choice(crm_records)["lead_id"]
        lines.append(
            make_sheet_line(
                random_short_name(rng),
                f"{lat:.6f}",
                f"{lng:.6f}",
                lead["lead_id"],
                grid,
            )
        )
    tables["audit_lines"] += [
        {
            "line_id": line_id,
            "sheet_name": "made_up.csv",
            "received_on": RUN_DAY,
            "csv_line": line,
        }
        for line_id, line in enumerate(lines, 1_000_000)
    ]


def _add_models(catalogue: list[dict]) -> None:
    newer_entries = [
        (
            "XB",
            "geo",
            0.5,
            '{"intercept": "1.5", "weights": {"haversine": "2", "b": true}}',
        ),
        (
            "XB",
            "non-geo",
            0.5,
            '{"intercept": -900, "weights": {"b": 3, "same_phone": 1e4}}',
        ),
        ("XC", "geo", None, '{"intercept": 1}'),
        ("XC", "non-geo", 0.5, "{broken"),
        ("XD", "geo", 0.5, '[{"intercept": 1}]'),
        ("XE", "geo", 0.5, '{"intercept": 0}'),
    ]
    for entry_id, (name, model_type, threshold, model_json) in enumerate(
        newer_entries, 1_000
    ):
        entry = {
            "entry_id": entry_id,
            "model_name": name,
            "model_type": model_type,
            "model_version": "4",
        }
        catalogue.append(
            entry
            | {
                "features": "['haversine', 'b', 'c','d']",
                "threshold": threshold,
                "model_json": model_json,
            }
        )
