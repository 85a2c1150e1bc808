"""Streaming reach counters over bronze rows.

Food reach: streaming de-duplication on (video_id, food_name) followed by a
count per food in update mode; Spark keeps both as checkpointed state, and
each micro-batch's changed totals replace those keys in a small result table.
No event-time watermark applies: a repeat may arrive at any time, so the
pair state is kept (RocksDB-backed when configured, see ``build_session``).

Daily mentions: a (video, food) pair's day is the latest publish date among
the rows giving it, so a reload can move it to another day.  A stateful
operator keyed by video remembers each of its foods' current day (a map
bounded by the vocabulary) and emits -1 for a day left and +1 for a day
entered; each micro-batch adds those deltas into the result.  Keying by
video rather than by pair halves the Python calls.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from mentionlens.operators.staging import explode_terms, stage_videos
from mentionlens.sources.tables import TableStore
from mentionlens.streaming.sources import apply_counts, checkpoint_id
from mentionlens.vocabulary import Vocabulary

REACH, DAILY = "food_reach", "daily_mentions"


def _pairs(raw_stream: DataFrame, vocab: Vocabulary) -> DataFrame:
    terms = explode_terms(stage_videos(raw_stream))
    return terms.select("video_id", vocab.canonical(F.col("term")).alias("food_name"), "published_date")


def food_reach_stream(raw_stream: DataFrame, store: TableStore, vocab: Vocabulary, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    counts = (_pairs(raw_stream, vocab).dropDuplicates(["video_id", "food_name"])
              .groupBy("food_name").agg(F.count(F.lit(1)).alias("videos")))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        apply_counts(store, REACH, checkpoint_id(store.spark, checkpoint), batch_id, batch, ["food_name"], "videos", mode="replace")

    writer = (counts.writeStream.outputMode("update").foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


DELTA_SCHEMA = "published_date date, food_name string, videos long"
STATE_SCHEMA = "foods array<string>, days array<date>"


def daily_mentions_stream(raw_stream: DataFrame, store: TableStore, vocab: Vocabulary, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    # Defined here so it is shipped to the Python workers by value.
    def move_days(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Per video: keep each food's latest day; emit -1 for a day left and +1 for a day entered."""
        current = dict(zip(*state.get)) if state.exists else {}
        newest: dict = {}
        for pdf in batches:
            for food, day in zip(pdf["food_name"], pdf["published_date"]):
                if food not in newest or day > newest[food]:
                    newest[food] = day
        rows = []
        for food, day in newest.items():
            old = current.get(food)
            if old is not None and day <= old:
                continue
            rows.append((day, food, 1))
            if old is not None:
                rows.append((old, food, -1))
            current[food] = day
        if rows:
            state.update((list(current), list(current.values())))
            yield pd.DataFrame(rows, columns=["published_date", "food_name", "videos"])

    deltas = (_pairs(raw_stream, vocab).groupBy("video_id")
              .applyInPandasWithState(move_days, DELTA_SCHEMA, STATE_SCHEMA, "append",
                                      GroupStateTimeout.NoTimeout))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        apply_counts(store, DAILY, checkpoint_id(store.spark, checkpoint), batch_id, batch,
                     ["published_date", "food_name"], "videos", mode="add")

    writer = deltas.writeStream.outputMode("append").foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Reference SQL (DuckDB): the final results once every bronze row has streamed in.

FOOD_REACH_SQL = """
SELECT food_name, count(DISTINCT video_id) AS videos FROM food_mentions GROUP BY 1
"""

DAILY_MENTIONS_SQL = """
SELECT published_date, food_name, count(DISTINCT video_id) AS videos FROM food_mentions GROUP BY 1, 2
"""
