"""Continuous ingest of landed search pages into bronze and the ledger.

Each micro-batch of newly landed pages goes through the same parse, tag and
first-hit selection as the daily load (ordered by requested_at first, since
pages arrive in that order) and drops videos already in bronze or the
ledger.  The resulting rows are staged under the micro-batch id before bronze
is appended and then the ledger.  The id kept in the checkpoint folder is part
of the key, so a new checkpoint on the same store never meets old batches.  A micro-batch replayed after a stop reuses
its staged rows, and both appends drop ids already present, so a stop between
the two writes is completed on replay and nothing is added twice.  No cursor
applies: the query checkpoint records which landed files are done.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mentionlens.operators.ingest import BRONZE_COLUMNS, extract_new_videos
from mentionlens.plans.bronze import LEDGER, RAW, drop_present
from mentionlens.sources.tables import TableStore
from mentionlens.streaming.sources import checkpoint_id
from mentionlens.vocabulary import Vocabulary

ARRIVAL_ORDER = ("requested_at", "query_pos", "response_id", "item_pos")


def ingest_page_batch(store: TableStore, pages: DataFrame, vocab: Vocabulary, loaded_at: str,
                      batch_name: str) -> DataFrame:
    """Load one batch of pages; returns the bronze rows staged for it."""
    staging = TableStore(store.spark, f"{store.root}/_stream_batches")
    label = batch_name
    if not staging.exists(label):
        candidates = extract_new_videos(pages, vocab, None, order=ARRIVAL_ORDER).checkpoint(eager=True)
        n = candidates.count()
        fresh = drop_present(drop_present(candidates, store.read(RAW), n), store.read(LEDGER), n)
        staging.replace(label, fresh.select(*BRONZE_COLUMNS,
                                            F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at")))
    rows = staging.read(label)
    n = rows.count()
    if n:
        to_bronze = drop_present(rows, store.read(RAW), n).checkpoint(eager=True)
        if not to_bronze.isEmpty():
            store.append(RAW, to_bronze)
        to_ledger = drop_present(rows.select("video_id"), store.read(LEDGER), n).checkpoint(eager=True)
        if not to_ledger.isEmpty():
            store.append(LEDGER, to_ledger.select("video_id", F.lit("SUCCESS").alias("processing_status")))
    return rows


def ingest_pages_stream(pages_stream: DataFrame, store: TableStore, vocab: Vocabulary, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the continuous ingest; ``available_now`` processes what has landed and stops."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        now = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0).isoformat(sep=" ")
        name = f"{checkpoint_id(store.spark, checkpoint)}-{batch_id:012d}"
        ingest_page_batch(store, batch, vocab, now, name)

    writer = pages_stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
