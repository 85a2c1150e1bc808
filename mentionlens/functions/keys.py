"""Row selection and surrogate keys.

``first_per_key`` keeps one row per key by an explicit order; Spark plans the
``row_number() == 1`` filter with a partial group limit before the shuffle, so
a hot key sends at most one row per map partition across the network.

``assign_surrogate_keys`` numbers rows 1..n in natural-key order without
funnelling them through one partition: range-partition by the natural key,
take each row's partition and position from ``monotonically_increasing_id``,
checkpoint so that layout is frozen, then add each partition's offset (a table
with one row per partition, broadcast back).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.session import scratch_root

_LOW_BITS = (1 << 33) - 1


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (give a total order for repeatable results)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def assign_surrogate_keys(
    df: DataFrame,
    key_col: str,
    natural_key: Sequence[str],
    start_after: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key_col`` = start_after + 1.. in ascending ``natural_key`` order.

    ``natural_key`` must be unique in ``df``.  The result is checkpointed to the
    shared scratch folder, which also freezes the numbering for later actions.
    """
    spark = df.sparkSession
    scratch_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    order = [F.col(c).asc_nulls_first() for c in natural_key]
    laid_out = (df.repartitionByRange(max(1, n), *order)
                .sortWithinPartitions(*order)
                .withColumn("_sk_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col("_sk_mid"), 33)
    pos = F.col("_sk_mid").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(1)
    counts = (laid_out.groupBy(part.alias("_sk_part")).agg(F.count(F.lit(1)).alias("_sk_rows")))
    offsets = counts.select(
        "_sk_part",
        F.coalesce(F.sum("_sk_rows").over(
            Window.orderBy("_sk_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_sk_offset"))
    numbered = (laid_out.withColumn("_sk_part", part)
                .join(F.broadcast(offsets), "_sk_part")
                .withColumn(key_col, (F.lit(int(start_after)) + F.col("_sk_offset") + pos).cast("long")))
    return numbered.drop("_sk_mid", "_sk_part", "_sk_offset")


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest non-NULL key of a stored table, 0 if there is none (one scalar to the driver)."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0
