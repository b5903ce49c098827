"""Composite row ids of the form ``market|provider|source|lead_id``, with ``%`` and ``|`` escaped in each field.

All functions take column names.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_FIELDS = ("global_entity_id", "lead_provider", "lead_source", "lead_id")


def _replace(text: Column | str, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


@cache
def pack(market: str, provider: str, source: str, lead_id: str) -> Column:
    """Build a row id from the four fields. Returns null if any field is null."""
    parts = []
    for col_name in (market, provider, source, lead_id):
        parts += [F.lit("|"), _replace(_replace(col_name, "%", "%25"), "|", "%7C")]
    return F.concat(*parts[1:])


@cache
def is_well_formed(row_id: str) -> Column:
    """Check that the id has exactly four fields. Empty fields are allowed."""
    return F.octet_length(row_id) - F.octet_length(_replace(row_id, "|", "")) == 3


@cache
def field(row_id: str, name: str) -> Column:
    """Extract and unescape one of ``ID_FIELDS``. Returns null if the id is malformed."""
    escaped = F.split_part(row_id, F.lit("|"), F.lit(ID_FIELDS.index(name) + 1))
    return F.when(
        is_well_formed(row_id), _replace(_replace(escaped, "%7C", "|"), "%25", "%")
    )


def unpack_fields(row_id: str) -> list[Column]:
    """Extract all four fields, each aliased to its name in ``ID_FIELDS``."""
    return [field(row_id, name).alias(name) for name in ID_FIELDS]


def get_shard(row_id: str, num_shards: int) -> Column:
    """Hash the id to a deterministic shard number from 0 to ``num_shards - 1``."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    return F.pmod(F.xxhash64(row_id), F.lit(num_shards)).cast("int")


def in_shard(row_id: str, shard: int, num_shards: int) -> Column:
    if not 0 <= shard < num_shards:
        raise ValueError(f"shard {shard} is outside a total of {num_shards}")
    return F.lit(True) if num_shards == 1 else get_shard(row_id, num_shards) == shard
