"""Idempotent bronze ingest and the scheduled daily run.

The batch of one run is computed once and written under the store's
``_batches`` folder, keyed by run time and mode, *before* either append:
the cursor and the anti joins read tables the run itself changes, so a lazy
plan re-evaluated between the two writes would see a different batch.  A
restart with the same run time reuses a written batch until its ledger append
is done; a later call of the same run looks for pages landed since, under the
cursor of its first call.  Bronze is appended
first and the ledger second; both appends drop ids already present, so a
rerun, or a restart after a stop between the writes, adds no duplicates.

Membership tests of a batch against bronze and the ledger (both grow without
bound) broadcast the batch's ids when the batch is below a row bound and
stream the big table past them; above the bound they fall back to a shuffle
join.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.operators.ingest import BRONZE_COLUMNS, extract_new_videos, high_watermark
from mentionlens.operators.quality import STAR_RULES, quality_report
from mentionlens.plans.star import refresh_star
from mentionlens.sources.tables import TableStore
from mentionlens.vocabulary import Vocabulary

RAW, LEDGER = "raw_videos", "processed_videos"
BROADCAST_BATCH_ROWS = 2_000_000
"""Largest batch whose ids are broadcast for membership tests."""


def present_ids(ids: DataFrame, table: DataFrame, n_ids: int, key: str = "video_id") -> DataFrame:
    """Distinct ids of ``ids`` that occur in ``table`` (exact comparison)."""
    probe = ids.select(key).where(F.col(key).isNotNull()).distinct()
    if n_ids <= BROADCAST_BATCH_ROWS:
        probe = F.broadcast(probe)
    return table.select(key).join(probe, key, "left_semi").distinct()


def drop_present(df: DataFrame, table: DataFrame, n_rows: int, key: str = "video_id") -> DataFrame:
    return df.join(present_ids(df, table, n_rows, key), key, "left_anti")


def _batch_label(run_ts: str | datetime, backfill: bool) -> str:
    stamp = str(run_ts).replace(" ", "T").replace(":", "")
    return f"{'history' if backfill else 'daily'}-{stamp}"


@dataclass
class BronzeLoad:
    extracted: int        # candidates extracted, before the ledger check
    added: DataFrame      # rows appended to bronze by this call


def load_bronze(store: TableStore, pages: DataFrame, vocab: Vocabulary, run_ts: str | datetime,
                backfill: bool = False) -> BronzeLoad:
    """Append new tagged videos to bronze, then record them in the ledger.

    ``backfill=True`` ignores the cursor (history load).  Ids in the ledger are
    skipped whatever their status; the ledger gains a SUCCESS row for every
    other candidate, even one already in bronze.
    """
    spark = store.spark
    batch_store = TableStore(spark, f"{store.root}/_batches")
    label = _batch_label(run_ts, backfill)
    cursor_table, finished = f"{label}-cursor", f"{label}-finished"
    if batch_store.latest_version(label) == batch_store.latest_version(finished):  # no batch was left half done
        raw, ledger = store.read(RAW), store.read(LEDGER)
        if not backfill and not batch_store.exists(cursor_table):
            batch_store.replace(cursor_table, high_watermark(raw, run_ts).select("watermark"))
        cursor = None if backfill else batch_store.read(cursor_table).scalar()
        candidates = extract_new_videos(pages, vocab, cursor).checkpoint(eager=True)
        n = candidates.count()
        in_ledger = present_ids(candidates, ledger, n).withColumn("in_ledger", F.lit(True))
        in_raw = present_ids(candidates, raw, n).withColumn("in_raw", F.lit(True))
        batch = (candidates.join(in_ledger, "video_id", "left").join(in_raw, "video_id", "left")
                 .select(*BRONZE_COLUMNS,
                         F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"),
                         F.coalesce("in_raw", F.lit(False)).alias("in_raw")))
        batch_store.replace(label, batch)
    batch = batch_store.read(label)
    n = batch.count()
    ts = F.lit(run_ts).cast("timestamp_ntz")
    fresh = batch.where(~F.col("in_ledger"))
    to_bronze = (drop_present(fresh.where(~F.col("in_raw")), store.read(RAW), n)
                 .select(*BRONZE_COLUMNS, ts.alias("loaded_at")).checkpoint(eager=True))
    if not to_bronze.isEmpty():
        store.append(RAW, to_bronze)
    to_ledger = (drop_present(fresh.select("video_id"), store.read(LEDGER), n)
                 .select("video_id", F.lit("SUCCESS").alias("processing_status")).checkpoint(eager=True))
    if not to_ledger.isEmpty():
        store.append(LEDGER, to_ledger)
    batch_store.replace(finished, spark.range(1))
    return BronzeLoad(extracted=n, added=to_bronze)


class DataRuleViolation(RuntimeError):
    """Raised after a run wrote its tables and report when a data rule failed."""

    def __init__(self, summary: DataFrame, failed: list[str]):
        super().__init__(f"{len(failed)} data rule(s) failed: {', '.join(failed[:10])}")
        self.summary = summary
        self.failed = failed


def daily_refresh(store: TableStore, pages: DataFrame, usda_foods: DataFrame, calendar: DataFrame,
                  vocab: Vocabulary, run_ts: str | datetime, raise_on_failure: bool = True) -> DataFrame:
    """One scheduled run: ingest, refresh the star and mart, run the rules, summarise.

    Returns one row: videos_extracted, videos_loaded, total_videos,
    total_mentions, top_foods.  The mart and the rule report are written
    before the rules are judged; with ``raise_on_failure`` a failed rule then
    raises ``DataRuleViolation`` carrying the summary.
    """
    spark = store.spark
    loaded = load_bronze(store, pages, vocab, run_ts)
    raw = store.read(RAW)
    star = refresh_star(raw, usda_foods, calendar, vocab, run_ts, store)
    report = quality_report({
        "raw_videos": raw, "usda_foods": usda_foods, "calendar_days": calendar,
        "food_mentions": star.mentions, "dim_foods": star.foods, "dim_channels": star.channels,
        "fact_mentions": star.fact, "food_mart": star.mart}, STAR_RULES)
    store.replace("quality_report", report)
    report = store.read("quality_report")
    top = (star.mart.where(F.col("mention_rank") <= 5)
           .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("mention_rank", "food_name"))),
                                         lambda x: x["food_name"]), ", ").alias("top_foods")))
    summary = spark.range(1).select(
        F.lit(loaded.extracted).cast("long").alias("videos_extracted"),
        F.lit(loaded.added.count()).cast("long").alias("videos_loaded"),
        F.lit(raw.count()).cast("long").alias("total_videos"),
        F.lit(star.fact.count()).cast("long").alias("total_mentions"),
        F.coalesce(top.scalar(), F.lit("")).alias("top_foods"))
    failed = [f"{r.table_name}.{r.column_name}:{r.rule}" for r in
              report.where(F.col("status") == "fail").select("table_name", "column_name", "rule").collect()]
    if failed and raise_on_failure:
        raise DataRuleViolation(summary, failed)
    return summary


# Reference SQL (DuckDB) for the rows a load adds.  Relation ``bronze_candidates``
# holds the extracted candidates (with or without the cursor).

LOAD_BRONZE_SQL = """
SELECT c.*, TIMESTAMP '2026-08-02 02:00:00' AS loaded_at FROM bronze_candidates c
WHERE video_id NOT IN (SELECT video_id FROM processed_videos WHERE video_id IS NOT NULL)
  AND video_id NOT IN (SELECT video_id FROM raw_videos WHERE video_id IS NOT NULL)
"""

# The run summary over the star rebuilt from updated bronze.  Relations:
# bronze_candidates, loaded (rows the load adds), raw_updated, fact_updated, mart_updated.
DAILY_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM bronze_candidates) AS videos_extracted,
  (SELECT count(*) FROM loaded) AS videos_loaded,
  (SELECT count(*) FROM raw_updated) AS total_videos,
  (SELECT count(*) FROM fact_updated) AS total_mentions,
  coalesce((SELECT string_agg(food_name, ', ' ORDER BY mention_rank) FROM mart_updated WHERE mention_rank <= 5), '')
    AS top_foods
"""
