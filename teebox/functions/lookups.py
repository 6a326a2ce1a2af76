"""Maps from match keys that stay fast for a whole field of players.

Spark searches a map entry by entry. A lookup is therefore an array of small maps,
and a hash of the key tells which of them to search.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 32


def _part(key: Column) -> Column:
    return F.pmod(F.hash(key), F.lit(PARTS))


def collect_lookups(df: DataFrame, groups: Sequence[str], key: str, value: Column, name: str) -> DataFrame:
    """One row per ``groups`` with ``name``: the lookup from its ``key``, distinct and never null, to ``value``."""
    maps = df.groupBy(*groups, _part(F.col(key)).alias("_part")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(key).alias("key"), value.alias("value")))).alias("_map"))
    found = maps.groupBy(*groups).agg(F.map_from_entries(F.collect_list(F.struct("_part", "_map"))).alias("_maps"))
    empty = F.create_map().cast(maps.schema["_map"].dataType)
    return found.select(*groups, F.array(*[
        F.coalesce(F.try_element_at("_maps", F.lit(part)), empty) for part in range(PARTS)]).alias(name))


def has_key(lookup: Column, key: Column) -> Column:
    """Whether the lookup holds ``key``; null if either is null."""
    return F.map_contains_key(F.get(lookup, _part(key)), key)


def value_of(lookup: Column, key: Column) -> Column:
    """What the lookup holds for ``key``, or null."""
    return F.try_element_at(F.get(lookup, _part(key)), key)
