"""Keeping the star schema current from streamed bronze rows.

Each micro-batch is written to the store's streamed bronze folder as its own
partition (a replayed batch finds its committed partition and does not write
it again), then the incremental star loads run over only the videos the
batch touches (all of their bronze rows, found by a broadcast semi join on
the batch's ids): new foods and channels are appended with keys after the
stored ones, and videos without fact rows get theirs.  The mart's per-food
metrics are folded forward from the added fact rows instead of re-reading
the whole fact; only a replayed batch, whose earlier attempt may have
appended fact rows already, rebuilds the mart from the whole fact.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mentionlens.operators.dimensions import build_dim_channels, build_dim_foods
from mentionlens.operators.facts import build_fact_mentions
from mentionlens.operators.marts import build_food_mart, mart_from_metrics, merge_mart_metrics
from mentionlens.operators.staging import food_mentions, stage_videos
from mentionlens.plans.bronze import BROADCAST_BATCH_ROWS
from mentionlens.plans.star import CHANNELS, FACT, FOODS, MART
from mentionlens.sources.tables import TableStore
from mentionlens.streaming.sources import checkpoint_id
from mentionlens.vocabulary import Vocabulary


STREAMED_BRONZE = "streamed_bronze"


def refresh_star_batch(store: TableStore, batch: DataFrame, batch_name: str, usda_foods: DataFrame,
                       calendar: DataFrame, vocab: Vocabulary, run_ts: str | datetime) -> None:
    """Apply one batch of bronze rows to the stored star (creating it on the first batch)."""
    batch = batch.checkpoint(eager=True)
    n = batch.count()
    if n == 0:
        return
    bronze = TableStore(store.spark, f"{store.root}/{STREAMED_BRONZE}")
    replayed = bronze.exists(batch_name)  # only a complete write counts
    if not replayed:
        bronze.replace(batch_name, batch)
    ids = batch.select("video_id").where(F.col("video_id").isNotNull()).distinct()
    if n <= BROADCAST_BATCH_ROWS:
        ids = F.broadcast(ids)
    rows = bronze.read_together(bronze.names()).join(ids, "video_id", "left_semi")
    stage = stage_videos(rows)
    mentions = food_mentions(stage, vocab)
    def stored(name: str) -> DataFrame | None:
        return store.read(name) if store.exists(name) else None

    store.append(FOODS, build_dim_foods(mentions, usda_foods, vocab, existing=stored(FOODS)))
    store.append(CHANNELS, build_dim_channels(stage, run_ts, existing=stored(CHANNELS)))
    foods, channels = store.read(FOODS), store.read(CHANNELS)
    added_fact = build_fact_mentions(mentions, stage, foods, channels, calendar, run_ts,
                                     existing=stored(FACT)).checkpoint(eager=True)
    had_mart = store.exists(MART)
    store.append(FACT, added_fact, sort_by="published_at")
    if replayed or not had_mart:
        store.replace(MART, build_food_mart(store.read(FACT), foods, calendar))
    else:
        store.replace(MART, mart_from_metrics(merge_mart_metrics(store.read(MART), added_fact, calendar), foods))


def star_refresh_stream(raw_stream: DataFrame, store: TableStore, usda_foods: DataFrame, calendar: DataFrame,
                        vocab: Vocabulary, run_ts: str | datetime, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"{checkpoint_id(store.spark, checkpoint)}-{batch_id:012d}"
        refresh_star_batch(store, batch, name, usda_foods, calendar, vocab, run_ts)

    writer = raw_stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
