"""Table I/O: source folders and a versioned Parquet table store.

A *tables folder* holds one Parquet dataset per table, ``<dir>/<name>.parquet``.
A ``TableStore`` is a writable folder of tables that jobs append to and
replace.  Each table lives in numbered version folders
(``<root>/<name>/v00000001-<attempt>``); the current version is the highest
number whose ``_SUCCESS`` marker exists.  Every write goes to a fresh folder,
so nothing is ever overwritten or deleted: a write that died half-way leaves
a folder without a marker, which readers ignore.  Replacing writes a new
version (Spark cannot overwrite a table it is reading); appending adds files
to the current version.  One writer per store is assumed, as for the daily
load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SOURCE_TABLES = (
    "search_responses", "raw_videos", "processed_videos", "usda_foods",
    "calendar_days", "food_lexicon", "documents",
)


def read_source(spark: SparkSession, tables_dir: str, name: str,
                schema: StructType | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def insert_if_absent(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``target`` (what an insert-only merge adds).

    NULL keys in ``target`` never block an insert.
    """
    stored = target.select(key).where(F.col(key).isNotNull())
    return batch.join(stored, key, "left_anti")


def upsert_by_key(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """``target`` with rows of ``batch`` replacing those with the same key and the rest added.

    Keeps the target's column order.
    """
    kept = target.join(batch.select(key), key, "left_anti").select(*target.columns)
    return kept.unionByName(batch, allowMissingColumns=True)


class TableStore:
    """A folder of versioned Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- layout ---------------------------------------------------------------

    def _versions(self, name: str) -> list[tuple[int, str]]:
        """Complete versions of ``name`` as (number, folder), ascending."""
        table_dir = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(table_dir):
            return []
        found = []
        for status in self._fs.listStatus(table_dir):
            leaf = status.getPath().getName()
            number = leaf[1:9]
            if status.isDirectory() and leaf.startswith("v") and number.isdigit():
                if self._fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                    found.append((int(number), f"{self.root}/{name}/{leaf}"))
        return sorted(found)

    def _new_version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:08d}-{uuid.uuid4().hex[:8]}"

    def latest_version(self, name: str) -> int:
        """Number of the current version, 0 if there is none."""
        versions = self._versions(name)
        return versions[-1][0] if versions else 0

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def path(self, name: str) -> str:
        versions = self._versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name!r} not found in {self.root}")
        return versions[-1][1]

    # -- reads and writes -----------------------------------------------------

    def read(self, name: str) -> DataFrame:
        """The current version; rows older than an added column have NULL in it."""
        path = self.path(name)
        widened = [f"{path}/{s.getPath().getName()}" for s in self._fs.listStatus(self._Path(path))
                   if s.getPath().getName().startswith("_columns-") and self._fs.exists(self._Path(s.getPath(), "_SUCCESS"))]
        reader = self.spark.read
        if widened:
            reader = reader.schema(self.spark.read.parquet(max(widened)).schema)
        return reader.parquet(path)

    def replace(self, name: str, df: DataFrame, sort_by: str | None = None,
                range_partitions: int | None = None) -> str:
        """Write ``df`` as the next version of ``name``; it becomes current when complete.

        ``sort_by`` lays the files out by a column (range-partitioned, sorted
        within files) so readers filtering on it skip files by their min/max.
        """
        versions = self._versions(name)
        target = self._new_version_path(name, (versions[-1][0] + 1) if versions else 1)
        if sort_by is not None:
            n = range_partitions or int(self.spark.conf.get("spark.sql.shuffle.partitions", "200"))
            df = df.repartitionByRange(n, F.col(sort_by)).sortWithinPartitions(sort_by)
        df.write.mode("errorifexists").parquet(target)
        return target

    def append(self, name: str, df: DataFrame, sort_by: str | None = None) -> None:
        """Add ``df``'s rows to the current version (creating the table if needed).

        New columns are allowed: an empty Parquet dataset beside the version's files
        then records the wider schema, which ``read`` applies.  ``sort_by`` lays the
        added files out as ``replace`` does, in as few files as their size needs.
        """
        if not self.exists(name):
            self.replace(name, df, sort_by)
            return
        stored = self.read(name)
        if set(df.columns) - set(stored.columns):
            columns = stored.limit(0).unionByName(df.limit(0), allowMissingColumns=True)
            columns.write.mode("append").parquet(f"{self.path(name)}/_columns-{len(columns.columns):06d}")
        if sort_by is not None:
            df = df.repartitionByRange(F.col(sort_by)).sortWithinPartitions(sort_by)
        df.write.mode("append").parquet(self.path(name))

    def write_version(self, name: str, df: DataFrame, version: int) -> None:
        """Write ``df`` as version number ``version`` unless a complete one already exists.

        Streaming sinks number versions by micro-batch, so a replayed batch whose
        earlier attempt completed adds nothing, and one whose attempt died
        writes a fresh folder beside the incomplete one.
        """
        if any(v == version for v, _ in self._versions(name)):
            return
        df.write.mode("errorifexists").parquet(self._new_version_path(name, version))

    def read_version_before(self, name: str, version: int, after: int = 0) -> DataFrame | None:
        """The newest complete version below ``version`` and above ``after``, or None."""
        older = [path for v, path in self._versions(name) if after < v < version]
        return self.spark.read.parquet(older[-1]) if older else None

    def read_together(self, names: list[str]) -> DataFrame:
        """The current versions of several tables of one schema, as one."""
        return self.spark.read.parquet(*(self.path(name) for name in names))

    def names(self) -> list[str]:
        """All tables of the store that have a complete version."""
        root = self._Path(self.root)
        found = [s.getPath().getName() for s in self._fs.listStatus(root)] if self._fs.exists(root) else []
        return [name for name in sorted(found) if self.exists(name)]

    def is_directory(self, path: str) -> bool:
        p = self._Path(path)
        return self._fs.exists(p) and self._fs.getFileStatus(p).isDirectory()

    def seed(self, name: str, df: DataFrame) -> None:
        """Create ``name`` from ``df`` unless it already exists."""
        if not self.exists(name):
            self.replace(name, df)
