"""Rebuilding bronze and ledger by repeating past daily loads over their landed pages.

Every run depends on what the runs before it loaded: the latest publish time in bronze is its cursor, and ids in the
ledger are skipped. Yet once all cursors are known, all runs can be done together: a video is loaded by the first run
that finds it. So the cursors are guessed, the runs done with them, and the cursors taken anew from what was loaded,
until they stay the same. A run's load depends on no later cursor, so each round settles at least one more run, and
cursors that stay the same are those of runs done one by one. Where publish times are seldom edited, a few
rounds do for any number of days.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.keys import first_per_key
from mentionlens.operators.ingest import BRONZE_COLUMNS, HIT_ORDER, shape_bronze_rows, tag_hits, with_published_time
from mentionlens.plans.bronze import LEDGER, RAW
from mentionlens.sources.search_pages import page_hits
from mentionlens.sources.tables import TableStore
from mentionlens.vocabulary import Vocabulary

RUN_HOUR, LOOKBACK = time(2), timedelta(days=7)
SUMMARY = "run_date date, watermark timestamp_ntz, videos_extracted long, videos_loaded long, total_videos long"


def watermarks_after(dates: list[date], newest: dict[date, datetime]) -> dict[date, datetime]:
    """The cursor of each run, given the latest publish time among the videos that each run loads."""
    watermarks, latest = {}, None
    for day in dates:
        watermarks[day] = latest or datetime.combine(day, RUN_HOUR) - LOOKBACK
        if day in newest and newest[day] >= watermarks[day]:
            latest = newest[day]
    return watermarks


def found_by_runs(hits: DataFrame, watermarks: dict[date, datetime]) -> DataFrame:
    """The hits that are not before the cursor of their own day's run, with that run's time as ``loaded_at``."""
    runs = [(day, datetime.combine(day, RUN_HOUR), watermark) for day, watermark in watermarks.items()]
    runs = hits.sparkSession.createDataFrame(runs, "run_date date, loaded_at timestamp_ntz, watermark timestamp_ntz")
    return hits.join(F.broadcast(runs), "run_date").where(F.col("published_at") >= F.col("watermark"))


def replay_daily_runs(store: TableStore, pages: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Repeat one run per request date, in order, from empty tables; write bronze and ledger and return a row per run."""
    spark, hits_path = store.spark, f"{store.root}/_hits"
    run_date = F.to_date("requested_at").alias("run_date")
    dates = [row.run_date for row in pages.select(run_date).distinct().orderBy("run_date").collect()]
    hits = with_published_time(tag_hits(page_hits(pages), vocab)).select("*", run_date)
    hits.write.parquet(hits_path)  # the pages are parsed and tagged once
    hits = spark.read.schema(hits.schema).parquet(hits_path)

    # No cursor is before the first run's.
    guess, watermarks = None, {day: datetime.combine(dates[0], RUN_HOUR) - LOOKBACK for day in dates}
    while watermarks != guess:
        guess = watermarks
        found = found_by_runs(hits, guess)
        loaded = first_per_key(found, ["video_id"], [F.col(name).asc() for name in ("run_date", *HIT_ORDER)])
        loads = {row.run_date: row for row in loaded.groupBy("run_date").agg(
            F.max("published_at").alias("newest"), F.count(F.lit(1)).alias("videos")).collect()}
        watermarks = watermarks_after(dates, {day: load.newest for day, load in loads.items()})

    store.replace(RAW, shape_bronze_rows(loaded, "loaded_at").select(*BRONZE_COLUMNS, "loaded_at"))
    store.replace(LEDGER, store.read(RAW).select("video_id", F.lit("SUCCESS").alias("processing_status")))
    extracted = dict(found.groupBy("run_date").agg(F.count_distinct("video_id")).collect())
    runs, total = [], 0
    for day in dates:
        videos = loads[day].videos if day in loads else 0
        total += videos
        runs.append((day, watermarks[day], extracted.get(day, 0), videos, total))
    return spark.createDataFrame(runs, SUMMARY)
