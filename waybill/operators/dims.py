"""Base registry lookups and size-checked broadcast joins.

The registry is maintained by hand: a base can be listed twice with another
coordinator, state or spelling. Every lookup first reduces it to one row per
normalised base key, on an explicit order, so joins never multiply facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.keys import base_key

# A dimension is broadcast only when it is proven to be at most this many rows
# (a registry row of a few short strings is well under 100 bytes, so the bound
# keeps a broadcast near 20 MB per executor); beyond that the join falls back
# to a shuffle join, and AQE may still convert it at run time from measured
# sizes.
BROADCAST_MAX_ROWS = 250_000


def checked_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``dim`` when its row count is within ``max_rows``.

    The count runs on the (already reduced) dimension only, never on facts.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def coordinator_by_key(registry: DataFrame) -> DataFrame:
    """One row per base key: the smallest non-null coordinator (null if none)."""
    return (registry
            .select(base_key("base_name").alias("base_key"), "coordinator")
            .groupBy("base_key")
            .agg(F.min("coordinator").alias("coordinator")))


def registry_by_key(registry: DataFrame) -> DataFrame:
    """One registry row per base key.

    The kept row has the smallest base_code, then smallest coordinator (nulls
    last), then smallest state, then smallest base_name. Done as an aggregate
    of a struct (partial aggregation, no window over the table).
    """
    ordered = F.struct(
        F.col("base_code"),
        F.col("coordinator").isNull().alias("coordinator_missing"),
        F.col("coordinator"), F.col("state"), F.col("base_name"),
        F.col("branch"), F.col("is_franchise"), F.col("regional"))
    best = (registry
            .select(base_key("base_name").alias("base_key"), ordered.alias("r"))
            .where(F.col("base_key").isNotNull())
            .groupBy("base_key").agg(F.min("r").alias("r")))
    return best.select("base_key", "r.base_code", "r.coordinator", "r.state", "r.base_name",
                       "r.branch", "r.is_franchise", "r.regional")
