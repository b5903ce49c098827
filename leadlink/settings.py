"""The parameters of a matching run and their defaults."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Jobs never read the system clock, so every run is reproducible. Schedulers pass their own date.
DEFAULT_RUN_DATE = date(2024, 9, 30)
DEFAULT_LOOKBACK_DAYS = 1

CRM_SOURCE = "crm"
SHOP_SOURCE = "shop_atlas"

LINEAR_MODEL_VERSION = "4"
BOOSTED_MODEL_VERSION = "5"

LEFT, RIGHT = SIDES = ("left", "right")
GEO, NON_GEO = MODEL_TYPES = ("geo", "non-geo")
NAME_ONLY = "name-only"
NAME_ONLY_THRESHOLD = 0.8
# Models are named after their country. Global models use this name instead.
ALL_COUNTRIES = "all"


@dataclass(frozen=True)
class CandidateRules:
    """Distance and name similarity thresholds for selecting a lead and a CRM record as a candidate pair."""

    near_km: float = 2.0
    city_km: float = 40.0
    name_threshold: float = 0.5

    def __post_init__(self) -> None:
        if min(self.near_km, self.city_km) <= 0:
            raise ValueError("distances must be positive")
        if not 0 < self.name_threshold <= 1:
            raise ValueError("the name threshold must be above 0 and at most 1")


DEFAULT_RULES = CandidateRules()


def validate_allowed_values(label: str, values, allowed) -> None:
    """Raise ``ValueError`` if any of ``values`` is not in ``allowed``."""
    unknown = [value for value in values if value not in allowed]
    if unknown:
        raise ValueError(
            f"unknown {label}: {', '.join(map(repr, unknown))}; expected one of {sorted(allowed)}"
        )
