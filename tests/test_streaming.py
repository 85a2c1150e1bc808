"""Streaming jobs: micro-batches, restarts from the checkpoint, and final results."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from mentionlens.operators.staging import food_mentions, stage_videos
from mentionlens.plans import bronze
from mentionlens.plans.star import build_star
from mentionlens.sources.calendar import date_dimension
from mentionlens.sources.tables import TableStore
from mentionlens.streaming import reach
from mentionlens.streaming.ingest import ingest_pages_stream
from mentionlens.streaming.sources import read_stream
from mentionlens.streaming.star import star_refresh_stream
from tests.builders import ledger, page_body, pages, raw, ts, usda
from mentionlens.vocabulary import Vocabulary

VOCAB = Vocabulary.default()


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _video(vid, foods, published, loaded, channel="Made-up Kitchen"):
    return {"video_id": vid, "title": f"{foods} video", "description": "", "channel_title": channel,
            "published_at": ts(published), "url": "u", "mentioned_foods": foods, "year": int(published[:4]),
            "loaded_at": ts(loaded) if loaded else None}


def test_page_stream_loads_each_video_once_across_restarts(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.seed(bronze.RAW, raw(spark, [_video("known", "rice", "2026-01-01 10:00:00", "2026-01-02 02:00:00")]))
    store.seed(bronze.LEDGER, ledger(spark, ["ledgered"]))
    first = pages(spark, [{"response_id": 1, "requested_at": ts("2026-08-01 02:00:00"), "body": page_body([
        {"id": "v1", "title": "banana", "published": "2026-07-31T10:00:00Z"},
        {"id": "known", "title": "rice", "published": "2026-01-01T10:00:00Z"},
        {"id": "ledgered", "title": "egg", "published": "2026-07-31T10:00:00Z"}])},
        {"response_id": 2, "requested_at": ts("2026-08-01 02:00:00"), "body": "{broken"}])
    _land(first, landing, "day1")
    checkpoint = f"{store.root}/_checkpoints/ingest"
    schema = first.schema
    ingest_pages_stream(read_stream(spark, landing, schema, files_per_trigger=1), store, VOCAB, checkpoint).awaitTermination()
    second = pages(spark, [{"response_id": 3, "requested_at": ts("2026-08-02 02:00:00"), "body": page_body([
        {"id": "v1", "title": "banana again", "published": "2026-07-31T10:00:00Z"},
        {"id": "v2", "title": "oatmeal", "published": "2026-08-01T10:00:00Z"}])}])
    _land(second, landing, "day2")
    ingest_pages_stream(read_stream(spark, landing, schema, files_per_trigger=1), store, VOCAB, checkpoint).awaitTermination()
    ingest_pages_stream(read_stream(spark, landing, schema, files_per_trigger=1), store, VOCAB, checkpoint).awaitTermination()
    bronze_rows = {r.video_id: r.title for r in store.read(bronze.RAW).collect()}
    assert bronze_rows == {"known": "rice video", "v1": "banana", "v2": "oatmeal"}
    assert sorted(r.video_id for r in store.read(bronze.LEDGER).collect()) == ["ledgered", "v1", "v2"]


def _bronze_stream_inputs(spark, landing):
    rows = [_video("a", "rice,banana", "2024-01-01 10:00:00", None),
            _video("b", "rice", "2024-01-05 10:00:00", "2024-01-06 02:00:00"),
            _video("a", "rice,banana", "2024-01-01 10:00:00", "2024-03-01 02:00:00"),
            _video("c", "carb,CARBS", "2024-02-01 10:00:00", "2024-02-02 02:00:00"),
            _video("b", "rice", "2024-01-09 10:00:00", "2025-01-06 02:00:00")]
    by_load = sorted(rows, key=lambda r: (r["loaded_at"] is not None, r["loaded_at"] or ts("1970-01-01 00:00:00")))
    for i, chunk in enumerate([by_load[:2], by_load[2:4], by_load[4:]]):
        _land(raw(spark, chunk), landing, f"part{i}")
    return raw(spark, rows)


def test_reach_streams_count_distinct_videos_and_move_reloaded_days(spark):
    landing = tempfile.mkdtemp(prefix="bronze-landing-")
    everything = _bronze_stream_inputs(spark, landing)
    expected = food_mentions(stage_videos(everything), VOCAB)
    for name, start, keys in (
            (reach.REACH, reach.food_reach_stream, ["food_name"]),
            (reach.DAILY, reach.daily_mentions_stream, ["published_date", "food_name"])):
        store = TableStore(spark, tempfile.mkdtemp(prefix="reach-"))
        checkpoint = f"{store.root}/_checkpoints/{name}"
        start(read_stream(spark, landing, everything.schema, files_per_trigger=1), store, VOCAB, checkpoint).awaitTermination()
        start(read_stream(spark, landing, everything.schema, files_per_trigger=1), store, VOCAB, checkpoint).awaitTermination()
        want = {tuple(r[:-1]): r[-1] for r in expected.groupBy(*keys).agg(F.count_distinct("video_id")).collect()}
        got = {tuple(r[:-1]): r[-1] for r in store.read(name).select(*keys, "videos").collect()}
        assert got == want, name
    daily = {(str(r.published_date), r.food_name) for r in store.read(reach.DAILY).collect()}
    assert ("2024-01-05", "rice") not in daily and ("2024-01-09", "rice") in daily


def test_streamed_star_matches_batch_mart_counts(spark):
    landing = tempfile.mkdtemp(prefix="star-landing-")
    everything = _bronze_stream_inputs(spark, landing)
    store = TableStore(spark, tempfile.mkdtemp(prefix="star-"))
    cal = date_dimension(spark)
    star_refresh_stream(read_stream(spark, landing, everything.schema, files_per_trigger=1), store, usda(spark, []),
                        cal, VOCAB, "2026-08-02 02:00:00", f"{store.root}/_checkpoints/star").awaitTermination()
    streamed = {r.food_name: (r.video_mention_count, r.mention_rank) for r in store.read("food_mart").collect()}
    batch = build_star(everything, usda(spark, []), cal, VOCAB, "2026-08-02 02:00:00").mart
    assert streamed == {r.food_name: (r.video_mention_count, r.mention_rank) for r in batch.collect()}
    assert store.read("fact_mentions").groupBy("mention_key").count().where("count > 1").count() == 0


def test_replayed_star_batch_changes_nothing(spark):
    from mentionlens.streaming.star import refresh_star_batch
    store = TableStore(spark, tempfile.mkdtemp(prefix="replay-"))
    cal = date_dimension(spark)
    first = raw(spark, [_video("a", "rice,banana", "2024-01-01 10:00:00", "2024-01-02 02:00:00")])
    second = raw(spark, [_video("b", "rice", "2024-02-01 10:00:00", "2024-02-02 02:00:00", channel="Other"),
                         _video("a", "rice,egg", "2024-01-01 10:00:00", "2024-03-02 02:00:00")])
    refresh_star_batch(store, first, "a-0", usda(spark, []), cal, VOCAB, "2026-08-02 02:00:00")
    refresh_star_batch(store, second, "a-1", usda(spark, []), cal, VOCAB, "2026-08-02 02:00:00")
    before = {t: sorted(store.read(t).collect()) for t in ("dim_foods", "dim_channels", "fact_mentions", "food_mart")}
    refresh_star_batch(store, second, "a-1", usda(spark, []), cal, VOCAB, "2026-08-02 02:00:00")
    after = {t: sorted(store.read(t).collect()) for t in before}
    assert after == before
    assert {r.food_name: r.video_mention_count for r in after["food_mart"]} == {"rice": 2, "banana": 1}


def test_page_stream_completes_the_ledger_after_a_stop_between_writes(spark, monkeypatch):
    landing = tempfile.mkdtemp(prefix="landing-stop-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-stop-"))
    store.seed(bronze.RAW, raw(spark, [_video("known", "rice", "2026-01-01 10:00:00", "2026-01-02 02:00:00")]))
    store.seed(bronze.LEDGER, ledger(spark, ["ledgered"]))
    day1 = pages(spark, [{"response_id": 1, "body": page_body([
        {"id": "v1", "title": "banana"}, {"id": "v2", "title": "oatmeal"}])}])
    _land(day1, landing, "day1")
    checkpoint = f"{store.root}/_checkpoints/ingest"
    real_append = TableStore.append

    def stop_before_ledger(self, name, df):
        if name == bronze.LEDGER:
            raise RuntimeError("stopped between the writes")
        real_append(self, name, df)

    monkeypatch.setattr(TableStore, "append", stop_before_ledger)
    query = ingest_pages_stream(read_stream(spark, landing, day1.schema), store, VOCAB, checkpoint)
    try:
        query.awaitTermination()
    except Exception:
        pass
    monkeypatch.setattr(TableStore, "append", real_append)
    assert store.read(bronze.RAW).count() == 3 and store.read(bronze.LEDGER).count() == 1
    ingest_pages_stream(read_stream(spark, landing, day1.schema), store, VOCAB, checkpoint).awaitTermination()
    assert store.read(bronze.RAW).count() == 3
    assert sorted(r.video_id for r in store.read(bronze.LEDGER).collect()) == ["ledgered", "v1", "v2"]


def test_a_new_checkpoint_on_an_old_store_loses_no_pages(spark):
    landing, store = tempfile.mkdtemp(prefix="landing-"), TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.seed(bronze.RAW, raw(spark, []))
    store.seed(bronze.LEDGER, ledger(spark, []))
    for number, food in enumerate(("banana", "oatmeal")):
        page = pages(spark, [{"response_id": number, "requested_at": ts("2026-08-01 02:00:00"), "body": page_body([
            {"id": f"v{number}", "title": food, "published": "2026-07-31T10:00:00Z"}])}])
        _land(page, landing, f"day{number}")
        stream = read_stream(spark, landing, page.schema)
        ingest_pages_stream(stream, store, VOCAB, f"{store.root}/_checkpoints/{number}").awaitTermination()
    assert sorted(r.video_id for r in store.read(bronze.RAW).collect()) == ["v0", "v1"]
    assert sorted(r.video_id for r in store.read(bronze.LEDGER).collect()) == ["v0", "v1"]


def test_a_new_checkpoint_counts_afresh(spark):
    landing, store = tempfile.mkdtemp(prefix="landing-"), TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    rows = raw(spark, [_video("a", "rice", "2024-01-01 10:00:00", None)])
    _land(rows, landing, "one")
    for stream, table in ((reach.food_reach_stream, reach.REACH), (reach.daily_mentions_stream, reach.DAILY)):
        stream(read_stream(spark, landing, rows.schema), store, VOCAB, f"{store.root}/_checkpoints/{table}").awaitTermination()
    _land(raw(spark, [_video(f"b{i}", "rice", "2024-01-01 10:00:00", None) for i in range(4)]), landing, "two")
    for stream, table in ((reach.food_reach_stream, reach.REACH), (reach.daily_mentions_stream, reach.DAILY)):
        stream(read_stream(spark, landing, rows.schema), store, VOCAB, f"{store.root}/_checkpoints/{table}-new").awaitTermination()
        assert [r.videos for r in store.read(table).collect()] == [5]


def test_a_stop_during_the_streamed_bronze_write_loses_nothing(spark):
    from mentionlens.streaming.star import STREAMED_BRONZE, refresh_star_batch

    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    batch = raw(spark, [_video("a", "rice", "2024-01-01 10:00:00", None), _video("b", "banana", "2024-01-02 10:00:00", None)])
    # What a stop leaves: part of the rows, and no success marker.
    part = f"{store.root}/{STREAMED_BRONZE}/q-0/v00000001-stopped"
    batch.where("video_id = 'a'").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(part)
    refresh_star_batch(store, batch, "q-0", usda(spark, []), date_dimension(spark), VOCAB, "2026-08-02 02:00:00")
    assert {r.food_name for r in store.read("food_mart").collect()} == {"rice", "banana"}
