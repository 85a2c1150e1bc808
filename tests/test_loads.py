"""Idempotent bronze loads, the daily run, and incremental star loads on a fresh store."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from mentionlens.operators.dimensions import upsert_dim_channels
from mentionlens.operators.staging import stage_videos
from mentionlens.plans import bronze
from mentionlens.plans.star import build_star, load_star_increment
from mentionlens.sources.calendar import date_dimension
from mentionlens.sources.tables import TableStore
from mentionlens.vocabulary import Vocabulary
from tests.builders import ledger, page_body, pages, raw, ts, usda

VOCAB = Vocabulary.default()
RUN = "2026-08-02 02:00:00"


def _store(spark, raw_rows, ledger_ids):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.seed(bronze.RAW, raw(spark, raw_rows))
    store.seed(bronze.LEDGER, ledger(spark, ledger_ids))
    return store


OLD = {"video_id": "old1", "title": "rice bowl", "description": "", "channel_title": "Made-up Kitchen",
       "published_at": ts("2026-07-30 09:00:00"), "url": "u", "mentioned_foods": "rice", "year": 2026,
       "loaded_at": ts("2026-07-31 02:00:00")}


def _landed(spark):
    return pages(spark, [{"response_id": 1, "body": page_body([
        {"id": "old1", "title": "rice bowl", "published": "2026-07-30T09:00:00Z"},
        {"id": "new1", "title": "banana bread", "channel": "Made-up Kitchen", "published": "2026-08-01T07:00:00Z"},
        {"id": "new2", "title": "oatmeal", "channel": "Other", "published": "2026-08-01T08:00:00.000Z"},
        {"id": "done", "title": "pasta", "published": "2026-08-01T09:00:00+00:00"},
        {"id": "stale", "title": "egg", "published": "2026-07-01T09:00:00Z"}])}])


def test_load_adds_new_videos_once_and_records_them(spark):
    store = _store(spark, [OLD], ["done"])
    first = bronze.load_bronze(store, _landed(spark), VOCAB, RUN)
    assert first.extracted == 4
    assert sorted(r.video_id for r in first.added.collect()) == ["new1", "new2"]
    assert store.read(bronze.RAW).count() == 3
    led = {r.video_id: r.processing_status for r in store.read(bronze.LEDGER).collect()}
    assert led == {"done": "SUCCESS", "old1": "SUCCESS", "new1": "SUCCESS", "new2": "SUCCESS"}
    again = bronze.load_bronze(store, _landed(spark), VOCAB, RUN)
    assert again.added.count() == 0
    assert store.read(bronze.RAW).count() == 3 and store.read(bronze.LEDGER).count() == 4


def test_a_second_call_of_a_run_loads_pages_landed_since(spark):
    store = _store(spark, [OLD], [])
    bronze.load_bronze(store, _landed(spark), VOCAB, RUN)
    late = pages(spark, [{"response_id": 2, "body": page_body([
        {"id": "late", "title": "rice", "published": "2026-07-30T10:00:00Z"},  # before the newest video by now stored
        {"id": "new1", "title": "banana bread", "published": "2026-08-01T07:00:00Z"}])}])
    again = bronze.load_bronze(store, _landed(spark).unionByName(late), VOCAB, RUN)
    assert [r.video_id for r in again.added.collect()] == ["late"]
    ids = [r.video_id for r in store.read(bronze.RAW).collect()]
    assert sorted(ids) == sorted(set(ids)) and "late" in ids


def test_restart_after_a_stop_between_the_writes_adds_no_duplicates(spark, monkeypatch):
    store = _store(spark, [OLD], [])
    real_append = TableStore.append

    def stop_before_ledger(self, name, df):
        if name == bronze.LEDGER:
            raise RuntimeError("stopped between the writes")
        real_append(self, name, df)

    monkeypatch.setattr(TableStore, "append", stop_before_ledger)
    with pytest.raises(RuntimeError):
        bronze.load_bronze(store, _landed(spark), VOCAB, RUN)
    monkeypatch.setattr(TableStore, "append", real_append)
    assert store.read(bronze.RAW).count() == 4 and store.read(bronze.LEDGER).count() == 0
    bronze.load_bronze(store, _landed(spark), VOCAB, RUN)
    assert store.read(bronze.RAW).groupBy("video_id").count().where("count > 1").count() == 0
    assert store.read(bronze.RAW).count() == 4
    assert sorted(r.video_id for r in store.read(bronze.LEDGER).collect()) == ["done", "new1", "new2", "old1"]


def test_batch_with_only_a_stored_video_at_the_cursor_adds_nothing(spark):
    store = _store(spark, [OLD], ["old1"])
    p = pages(spark, [{"body": page_body([{"id": "old1", "title": "rice bowl", "published": "2026-07-30T09:00:00Z"}])}])
    result = bronze.load_bronze(store, p, VOCAB, RUN)
    assert result.extracted == 1 and result.added.count() == 0
    assert store.read(bronze.LEDGER).count() == 1


def test_history_load_recovers_videos_older_than_the_cursor(spark):
    store = _store(spark, [OLD], ["done"])
    added = bronze.load_bronze(store, _landed(spark), VOCAB, RUN, backfill=True).added
    assert sorted(r.video_id for r in added.collect()) == ["new1", "new2", "stale"]


def test_daily_run_writes_everything_then_raises_on_a_failing_rule(spark):
    store = _store(spark, [OLD, dict(OLD, video_id="bad", published_at=None)], [])
    with pytest.raises(bronze.DataRuleViolation) as err:
        bronze.daily_refresh(store, _landed(spark), usda(spark, []), date_dimension(spark), VOCAB, RUN)
    assert "raw_videos.published_at:not_null" in err.value.failed
    assert store.exists("food_mart") and store.exists("quality_report")
    summary = err.value.summary.collect()[0]
    assert (summary.videos_extracted, summary.videos_loaded, summary.total_videos) == (4, 3, 5)


def test_daily_run_summary_and_rerun(spark):
    store = _store(spark, [OLD], ["done"])
    args = (_landed(spark), usda(spark, []), date_dimension(spark), VOCAB, RUN)
    s = bronze.daily_refresh(store, *args).collect()[0]
    assert (s.videos_extracted, s.videos_loaded, s.total_videos, s.total_mentions) == (4, 2, 3, 4)
    assert s.top_foods == "banana, bread, oatmeal, rice"
    sizes = {t: store.read(t).count() for t in ("raw_videos", "processed_videos", "dim_foods", "dim_channels",
                                                  "fact_mentions")}
    again = bronze.daily_refresh(store, *args).collect()[0]
    assert again.videos_loaded == 0
    assert sizes == {t: store.read(t).count() for t in sizes}


def _video(vid, foods, channel, published, loaded):
    return {"video_id": vid, "title": f"{foods} video", "description": "", "channel_title": channel,
            "published_at": ts(published), "url": "u", "mentioned_foods": foods, "year": int(published[:4]),
            "loaded_at": ts(loaded)}


def test_incremental_load_keeps_keys_and_frozen_values(spark):
    first = [_video("a", "rice", "Alpha", "2024-01-01 10:00:00", "2024-01-02 02:00:00"),
             _video("b", "banana", "Beta", "2024-02-01 10:00:00", "2024-02-02 02:00:00")]
    second = [_video("c", "avocado", "Alpha", "2025-03-01 10:00:00", "2025-03-02 02:00:00"),
              _video("a", "rice,egg", "Alpha", "2024-01-01 10:00:00", "2025-03-02 02:00:00"),
              _video("d", "rice", "Aardvark", "2025-03-05 10:00:00", "2025-03-06 02:00:00")]
    store = TableStore(spark, tempfile.mkdtemp(prefix="star-"))
    cal = date_dimension(spark)
    star1 = build_star(raw(spark, first), usda(spark, []), cal, VOCAB, RUN, store)
    keys1 = {r.food_name: r.food_key for r in star1.foods.collect()}
    chan1 = {r.channel_title_normalized: (r.channel_key, r.total_videos) for r in star1.channels.collect()}
    inc = load_star_increment(raw(spark, first + second), usda(spark, []), cal, VOCAB, RUN, store)
    keys2 = {r.food_name: r.food_key for r in store.read("dim_foods").collect()}
    assert {k: keys2[k] for k in keys1} == keys1
    assert min(keys2[n] for n in ("avocado", "egg")) > max(keys1.values())
    chan2 = {r.channel_title_normalized: (r.channel_key, r.total_videos) for r in store.read("dim_channels").collect()}
    assert chan2["alpha"] == chan1["alpha"] and chan2["aardvark"][0] > max(k for k, _ in chan1.values())
    assert sorted(r.mention_key.split("_")[0] for r in inc.fact.collect()) == ["c", "d"]
    mart = {r.food_name: r.video_mention_count for r in inc.star.mart.collect()}
    assert mart == {"rice": 2, "banana": 1, "avocado": 1}


def test_type1_refresh_updates_stored_channels_in_place(spark):
    from mentionlens.operators.dimensions import build_dim_channels
    first = [_video("a", "rice", "Alpha", "2024-01-01 10:00:00", "2024-01-02 02:00:00")]
    later = first + [_video("b", "rice", "ALPHA", "2023-05-01 10:00:00", "2025-01-02 02:00:00"),
                     _video("c", "rice", "Gamma", "2025-01-01 10:00:00", "2025-01-02 02:00:00")]
    stored = build_dim_channels(stage_videos(raw(spark, first)), "2025-01-01 02:00:00")
    merged = {r.channel_title_normalized: r for r in upsert_dim_channels(stored, stage_videos(raw(spark, later)), RUN).collect()}
    alpha = merged["alpha"]
    assert (alpha.channel_key, alpha.total_videos, alpha.channel_title) == (1, 2, "ALPHA")
    assert alpha.created_at == ts("2025-01-01 02:00:00") and alpha.updated_at == ts(RUN)
    assert merged["gamma"].channel_key == 2 and merged["gamma"].created_at == ts(RUN)


def test_append_with_a_new_column_widens_the_table(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="widen-"))
    store.replace("raw_videos", raw(spark, [OLD]))
    store.append("raw_videos", raw(spark, [dict(OLD, video_id="x")]).withColumn("source_phrase", F.lit("backfill")))
    rows = {r.video_id: r.source_phrase for r in store.read("raw_videos").collect()}
    assert rows == {"old1": None, "x": "backfill"}


def test_refresh_existing_updates_stored_dimensions_in_place(spark):
    first = [_video("a", "rice", "Alpha", "2024-01-01 10:00:00", "2024-01-02 02:00:00")]
    second = first + [_video("b", "rice,egg", "ALPHA", "2025-03-01 10:00:00", "2025-03-02 02:00:00")]
    store = TableStore(spark, tempfile.mkdtemp(prefix="type1-"))
    cal = date_dimension(spark)
    build_star(raw(spark, first), usda(spark, []), cal, VOCAB, "2025-01-01 02:00:00", store)
    nutrients = usda(spark, [{"fdc_id": 7, "food_name": "Rice", "protein_g": 2.0, "carbs_g": 28.0, "fat_g": 0.3,
                              "calories": 130.0}])
    load_star_increment(raw(spark, second), nutrients, cal, VOCAB, RUN, store, refresh_existing=True)
    foods = {r.food_name: (r.food_key, r.usda_fdc_id) for r in store.read("dim_foods").collect()}
    assert foods == {"rice": (1, 7), "egg": (2, None)}
    alpha = store.read("dim_channels").collect()
    assert [(r.channel_key, r.total_videos, r.channel_title, r.created_at) for r in alpha] == \
        [(1, 2, "ALPHA", ts("2025-01-01 02:00:00"))]
