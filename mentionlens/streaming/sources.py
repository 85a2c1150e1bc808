"""Streaming sources and the per-batch result tables the streaming jobs keep."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mentionlens.sources.tables import TableStore


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None,
                store: TableStore | None = None) -> DataFrame:
    """A streaming Parquet source over a landing folder (or a single landed file).

    Files are taken in modification-time order, each exactly once; the query
    checkpoint records which files are done.  A landing folder is searched
    recursively (daily subfolders are common).  A single file is addressed by
    a one-file glob because the file source needs a folder as its base.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    probe = store or TableStore(spark, path.rsplit("/", 1)[0])
    if probe.is_directory(path):
        reader = reader.option("recursiveFileLookup", "true")
    else:
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a streaming query keeps in its checkpoint folder: new folder, new id.

    Micro-batch numbers start at 0 in every checkpoint, so only id and number together name a batch.
    """
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def apply_counts(store: TableStore, name: str, source: str, batch_id: int, deltas: DataFrame, keys: list[str],
                 value: str, mode: str) -> None:
    """Fold one micro-batch into a small keyed count table, as a version of its own.

    ``mode="replace"`` takes the batch's values as the new totals of its keys;
    ``mode="add"`` adds them.  Keys whose count drops to 0 are removed.  A
    replayed batch finds its version written, so the table stays exactly-once.
    ``source`` is the id of the query's checkpoint.  A new checkpoint has seen no rows,
    so its counts start afresh, in versions after those of the one before.
    """
    from pyspark.sql import functions as F

    start = f"{name}_start_{source}"
    if not store.exists(start):
        store.replace(start, store.spark.createDataFrame([(store.latest_version(name),)], "version long"))
    base = store.read(start).first()["version"]
    previous = store.read_version_before(name, base + batch_id + 1, after=base)
    if previous is None:
        merged = deltas.groupBy(*keys).agg(F.sum(value).alias(value))
    elif mode == "replace":
        merged = previous.join(deltas.select(*keys), keys, "left_anti").unionByName(deltas.select(*keys, value))
    else:
        merged = previous.unionByName(deltas.select(*keys, value)).groupBy(*keys).agg(F.sum(value).alias(value))
    merged = merged.where(F.col(value) != 0).select(*keys, F.col(value).cast("long").alias(value))
    store.write_version(name, merged, base + batch_id + 1)
