"""Star loads that read new load days only.

Bronze is partitioned by load day, and a mark tells which days the star has. Rows of older days matter no more, with
one exception: videos whose mentions found no channel or no calendar day have no fact row yet and are tried again. Their
bronze rows are kept in a backlog table, so a load reads the new partitions and the backlog, however large bronze is.
A video that comes back on a later day has a later load time, so its older rows can't change its current state; a
channel or food that isn't stored yet has no older rows.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.operators.dimensions import build_dim_channels, build_dim_foods
from mentionlens.operators.facts import build_fact_mentions
from mentionlens.operators.staging import current_video_rows, food_mentions, stage_videos
from mentionlens.plans.bronze import drop_present
from mentionlens.plans.star import CHANNELS, FACT, FOODS
from mentionlens.sources.tables import TableStore
from mentionlens.vocabulary import Vocabulary

LOAD_DAY, BACKLOG, DONE = "load_day", "fact_backlog", "loaded_days"


def write_by_load_day(raw_videos: DataFrame, path: str) -> None:
    """Write bronze rows as one partition per load day, large days in several files.

    Rows without ``loaded_at`` share a partition, which only the first load reads.
    """
    rows = raw_videos.withColumn(LOAD_DAY, F.to_date("loaded_at"))
    rows.hint("rebalance", F.col(LOAD_DAY)).write.partitionBy(LOAD_DAY).parquet(path)


def days_to_load(store: TableStore, bronze: DataFrame, up_to: date) -> DataFrame:
    """Bronze rows of the load days after the last one done, up to ``up_to``; the first load takes all rows until then."""
    day = F.col(LOAD_DAY)
    if not store.exists(DONE):
        return bronze.where(day.isNull() | (day <= F.lit(up_to)))
    last = store.read(DONE).agg(F.max("up_to")).first()[0]
    return bronze.where((day > F.lit(last)) & (day <= F.lit(up_to)))


def load_new_days(store: TableStore, bronze: DataFrame, up_to: date, usda_foods: DataFrame, calendar: DataFrame,
                  vocab: Vocabulary, run_ts: str | datetime) -> DataFrame:
    """Add new foods, channels and mentions of the load days up to ``up_to`` to a stored star.

    Returns the new backlog: each video that mentions a food but has no fact row, with the ``reason`` (``no_channel`` or
    ``no_calendar_day``) and the day it was ``last_loaded``. A run without new days changes nothing.
    """
    first = not store.exists(DONE)
    rows = days_to_load(store, bronze, up_to)
    if not first:
        if rows.isEmpty():
            return open_videos(store.read(BACKLOG), vocab)
        rows = rows.unionByName(store.read(BACKLOG))
    rows = rows.checkpoint()
    stage = stage_videos(rows)
    mentions = food_mentions(stage, vocab).checkpoint()
    foods, channels = (None, None) if first else (store.read(FOODS), store.read(CHANNELS))
    store.append(FOODS, build_dim_foods(mentions, usda_foods, vocab, existing=foods))
    store.append(CHANNELS, build_dim_channels(stage, run_ts, existing=channels))
    todo = mentions if first else drop_present(mentions, store.read(FACT), mentions.count())
    fact = build_fact_mentions(todo, stage, store.read(FOODS), store.read(CHANNELS), calendar, run_ts).checkpoint()
    store.append(FACT, fact, sort_by="published_at")
    waiting = todo.join(fact, "video_id", "left_anti").select("video_id").distinct()
    store.replace(BACKLOG, rows.join(waiting, "video_id", "left_semi"))
    store.append(DONE, store.spark.range(1).select(F.lit(up_to).alias("up_to"), F.lit(run_ts).cast("timestamp_ntz").alias("run_at")))
    return open_videos(store.read(BACKLOG), vocab)


def open_videos(backlog: DataFrame, vocab: Vocabulary) -> DataFrame:
    """One row per video of the backlog: why it has no fact row, and when it was last loaded."""
    reason = F.when(F.col("channel_title_clean").isNull(), "no_channel").otherwise("no_calendar_day")
    current = current_video_rows(stage_videos(backlog)).select("video_id", reason.alias("reason"))
    loaded = backlog.groupBy("video_id").agg(F.to_date(F.max("loaded_at")).alias("last_loaded"))
    return current.join(loaded, "video_id")
