"""A synthetic market small enough to compute expected results by hand. Each lead exercises one rule.

All locations lie on one meridian and are given as northward offsets in kilometres. The geo model's log-odds
are 2 - 2 * km, so it accepts pairs up to 1 km apart. There is no non-geo model.
"""

from __future__ import annotations

import math
from datetime import date, datetime

MARKET = "MA_XA"
DAY = date(2024, 9, 1)


def row_id(lead_id: str, source: str = "maps") -> str:
    return f"{MARKET}|p|{source}|{lead_id}"


def crm_row_id(grid: str) -> str:
    return row_id(grid, "crm")


def match_prob_at(km: float) -> float:
    return 1 / (1 + math.exp(2 * km - 2))


def latitude(km: float) -> float:
    return 10 + math.degrees(km / 6371)


def market(**settings) -> dict:
    return {
        "global_entity_id": MARKET,
        "country_code": "XA",
        "lead_sources": ["maps", "rival_b"],
        **settings,
    }


def with_listing_ids(*listings: dict) -> list[dict]:
    return [
        {"listing_id": listing_id, **listing}
        for listing_id, listing in enumerate(listings)
    ]


def lead(
    lead_id: str,
    name: str,
    km: float | None,
    source: str = "maps",
    city_km: float | None = None,
    **overrides,
) -> dict:
    coordinates = {}
    for prefix, offset_km in (("restaurant", km), ("city", city_km)):
        if offset_km is not None:
            coordinates |= {
                f"{prefix}_lat": latitude(offset_km),
                f"{prefix}_long": 20.0,
            }
    ids = {
        "country_iso": "XA",
        "lead_provider": "p",
        "lead_source": source,
        "lead_id": lead_id,
    }
    return {
        **ids,
        "restaurant_name": name,
        "restaurant_address": "1 Main St",
        "report_date": DAY,
        **coordinates,
        **overrides,
    }


def record(grid: str, name: str, km: float | None, **overrides) -> dict:
    return lead(grid, name, km, "crm", **overrides)


def account(grid: str, status: str = "Active", **overrides) -> dict:
    return {
        "grid__c": grid,
        "global_entity_id": MARKET,
        "account_status__c": status,
        **overrides,
    }


def score(
    score_id: int, lead_id: str, grid: str, label: int, prob: float, day: int = 1
) -> dict:
    pair = {
        "left_row_id": row_id(lead_id),
        "right_row_id": crm_row_id(grid),
        "predicted_label": label,
        "prob": prob,
    }
    model = {"model_name": "XA", "model_version": "4", "model_type": "geo"}
    return {"score_id": score_id, **pair, **model, "scored_at": datetime(2024, 9, day)}


def labelled_pair(
    pair_id: int, lead_id: str, grid: str, label: int | None = 1, **overrides
) -> dict:
    pair = {
        "pair_id": pair_id,
        "left_row_id": row_id(lead_id),
        "right_row_id": crm_row_id(grid),
        "source_table": "t",
    }
    return {
        **pair,
        "country_iso": "XA",
        "match_label": label,
        "labelled_on": DAY,
        **overrides,
    }


def published(lead_id: str | None, grid: str | None, **overrides) -> dict:
    source_fields = {
        "global_entity_id": MARKET,
        "lead_provider": "p",
        "lead_source": "maps",
    }
    return {
        **source_fields,
        "lead_id": lead_id,
        "sf_grid_id": grid,
        "published_on": DAY,
        **overrides,
    }


def override_line(
    line_id: int, lead_id: str, grid: str, day: int = 1, km: float | None = 0
) -> dict:
    lat = "" if km is None else str(latitude(km))
    fields = [
        MARKET,
        "",
        "maps",
        "",
        "name",
        "",
        "",
        "",
        lat,
        "20",
        "",
        "",
        lead_id,
        "",
        "",
        "",
        grid,
    ]
    return {
        "line_id": line_id,
        "sheet_name": "s",
        "received_on": date(2024, 9, day),
        "csv_line": ",".join(fields),
    }


EXCLUDED_LISTINGS = [
    lead("dark", "x", 900, is_dark_kitchen=True),
    lead("deleted", "x", 900, isdeleted=True),
    lead("misplaced", "x", 900, is_correct_lat_long=False),
    lead("nowhere", "x", None),
    lead("no address", "x", None, city_km=900, restaurant_address=None),
    lead("other source", "x", 900, "social"),
    lead("abroad", "x", 900, country_iso="XB"),
    *(
        lead(lead_id, "x", 900)
        for lead_id in ("rejected", "offline", "corporate", "partner", "group")
    ),
]
LISTINGS = [
    *EXCLUDED_LISTINGS,
    lead("contested", "Alpha", 0),
    record("ACTIVE", "Alpha", 0.9),
    record("PAUSED", "Alpha", 0.6),
    record("PROSPECT", "Alpha", 0.3),
    record("STRAY", "Alpha", 0.1),
    lead("rival near", "Alpha", -0.2, "rival_b"),
    lead("rival far", "Alpha", -0.95, "rival_b"),
    lead("refused", "Bravo", 100),
    record("INSIDE", "Bravo", 101.99),
    record("OUTSIDE", "Bravo", 102.01),
    lead("half alike", "abcd", 200),
    record("HALF", "abxy", 200.2),
    record("LESS", "axyz", 200.1),
    lead("caller", "Delta", 300, phone_number="+999 555 0100"),
    record("SAME CITY", "Zulu", 339.9, phone_number="+999 555 0100"),
    record("OTHER CITY", "Zulu", 340.1, phone_number="+999 555 0100"),
    lead("no point", "Echo", None, city_km=400),
    record("IN TOWN", "Echo", 439.9),
    record("BEYOND", "Echo", 440.1),
    lead("has point", "Foxtrot", 500),
    record("NO POINT", "Foxtrot", None, city_km=539.9),
    lead("new 1", "Golf Grill", 600),
    lead("new 2", "Golf Grill", 600.8, "rival_b"),
    lead("new 3", "Golf", 601.6),
    record("BRAND", "Golf Grill", 800),
]
CONFIRMED_PAIRS = [
    ("contested", "ACTIVE"),
    ("contested", "PAUSED"),
    ("refused", "INSIDE"),
    ("refused", "OUTSIDE"),
    ("no point", "IN TOWN"),
    ("dark", "ACTIVE"),
    ("new 1", "BRAND"),
]
TABLES = {
    "listings": with_listing_ids(*LISTINGS),
    "markets": [market()],
    "crm_accounts": [
        account(
            "ACTIVE",
            branch_type="Branch - Main",
            revenue_model__c="Ads;Ordering Platform",
        ),
        account("PAUSED", "Paused"),
        account("BRAND", branch_type="Brand"),
        account("offline", revenue_model__c="Ads"),
        account("corporate", recordtypeid="c"),
        account("group", branch_type="Group"),
        account("rival far"),
    ],
    "crm_leads": [
        {"grid__c": "PROSPECT", "global_entity_id": MARKET},
        {
            "grid__c": "partner",
            "global_entity_id": MARKET,
            "special_characteristics__c": "0/0 Partner",
        },
    ],
    "record_types": [{"recordtypeid": "c", "record_type": "Corporate Account"}],
    "rejected_leads": [{"lead_id": "rejected"}],
    "model_catalogue": [
        {
            **{
                "entry_id": 1,
                "model_name": "XA",
                "model_type": "geo",
                "model_version": "4",
                "threshold": 0.5,
            },
            "model_json": '{"intercept": 2, "weights": {"haversine": -2}}',
        }
    ],
    "pair_scores": [
        score(1, "contested", "STRAY", 1, 0.99),
        score(2, "contested", "PROSPECT", 1, 0.9),
        score(3, "contested", "PAUSED", 1, 0.8),
        score(4, "contested", "ACTIVE", 1, 0.7),
        score(5, "refused", "INSIDE", 0, 0.88, day=2),
        score(6, "refused", "INSIDE", 1, 0.9),
        score(7, "no point", "IN TOWN", 1, 0.6),
    ],
    "labelled_pairs": [
        labelled_pair(pair_id, *pair) for pair_id, pair in enumerate(CONFIRMED_PAIRS)
    ],
    "audit_lines": [
        override_line(1, "contested", "PROSPECT", day=2),
        override_line(2, "contested", "PAUSED"),
        override_line(3, "contested", "NONE", day=3),
        override_line(4, "refused", "active"),
        override_line(5, "nobody", "ACTIVE"),
        override_line(6, "caller", "PAUSED"),
    ],
    "published_matches": [
        published(lead_id, grid)
        for lead_id, grid in [
            ("contested", "PAUSED"),
            ("refused", "INSIDE"),
            ("no point", None),
            ("gone", None),
        ]
    ],
}
