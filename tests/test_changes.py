"""Changes of stored videos and loads of new days leave the star that a full build would give."""

from __future__ import annotations

from datetime import timedelta

import pytest

from mentionlens.plans import new_days
from mentionlens.plans.bronze import LEDGER, RAW, load_bronze
from mentionlens.plans.corrections import refresh_stored_videos, remove_channel, retag_bronze
from mentionlens.plans.replay import replay_daily_runs
from mentionlens.plans.star import CHANNELS, FACT, FOODS, MART, build_star
from mentionlens.session import new_run_folder
from mentionlens.sources.calendar import date_dimension
from mentionlens.sources.tables import TableStore
from mentionlens.vocabulary import Vocabulary
from tests.builders import day, ledger, page_body, pages, raw, ts, usda

RUN = "2026-08-02 02:00:00"
VOCAB = Vocabulary.default()


def bronze(spark, rows):
    """Made-up videos: (id, title, tags, channel, published, loaded)."""
    return raw(spark, [{"video_id": v, "title": title, "description": "", "channel_title": channel, "published_at": ts(f"{d} 08:00:00"),
                        "url": "u", "mentioned_foods": tags, "year": int(d[:4]), "loaded_at": loaded and ts(f"{loaded} 02:00:00")}
                       for v, title, tags, channel, d, loaded in rows])


def by_name(fact, foods, channels):
    joined = fact.join(foods, "food_key").join(channels, "channel_key")
    return sorted(map(tuple, joined.select("video_id", "food_name", "channel_title_normalized", "date_key", "published_at").collect()))


@pytest.fixture
def store(spark):
    return TableStore(spark, new_run_folder(spark, "tests"))


def test_retagging_reaches_the_star_and_keeps_keys(spark, store):
    rows = [("a", "Rice and banana", "rice", "Pan Lab", "2022-02-01", "2022-02-02"),   # gains banana
            ("a", "Rice", "Rice, ", "Pan Lab", "2022-02-03", "2022-02-04"),            # knows its only keyword
            ("b", "Egg", None, "Pan Lab", "2022-02-01", "2022-02-02"),                 # has no tags yet
            ("c", "Nothing here", "milk", "Quiet Oven", "2022-02-01", None)]           # keeps what its text lacks
    given = (usda(spark, []), date_dimension(spark), VOCAB, RUN)
    store.replace(RAW, bronze(spark, rows))
    before = {r.food_name: r.food_key for r in build_star(store.read(RAW), *given, store).foods.collect()}
    gained = {tuple(row) for row in retag_bronze(store, *given).collect()}
    assert gained == {("a", "banana", day("2022-02-01")), ("b", "egg", day("2022-02-01"))}
    assert sorted(r.mentioned_foods for r in store.read(RAW).collect()) == ["Rice, ", "egg", "milk", "rice,banana"]

    full = build_star(store.read(RAW), *given)
    foods, channels = store.read(FOODS), store.read(CHANNELS)
    assert by_name(store.read(FACT), foods, channels) == by_name(full.fact, full.foods, full.channels)
    assert sorted(map(tuple, store.read(MART).drop("food_key").collect())) == sorted(map(tuple, full.mart.drop("food_key").collect()))
    after = {r.food_name: r.food_key for r in foods.collect()}
    assert before.items() <= after.items() and len(set(after.values())) == len(after) == 4

    versions = {name: store.latest_version(name) for name in store.names()}
    assert retag_bronze(store, *given).count() == 0
    assert versions == {name: store.latest_version(name) for name in store.names()}


def stored_like_a_full_build(store, given):
    """Whether the stored star equals a full build from stored bronze, but for keys."""
    full = build_star(store.read(RAW), *given)
    foods, channels = store.read(FOODS), store.read(CHANNELS)
    pairs = [(store.read(MART).drop("food_key"), full.mart.drop("food_key")), (foods.drop("food_key"), full.foods.drop("food_key")),
             (channels.drop("channel_key"), full.channels.drop("channel_key"))]
    return by_name(store.read(FACT), foods, channels) == by_name(full.fact, full.foods, full.channels) and all(
        sorted(map(str, a.collect())) == sorted(map(str, b.collect())) for a, b in pairs)


def keys(store):
    return ({r.food_name: r.food_key for r in store.read(FOODS).collect()},
            {r.channel_title_normalized: r.channel_key for r in store.read(CHANNELS).collect()})


def sizes(store):
    return {name: (store.latest_version(name), store.read(name).count()) for name in store.names()}


def test_edited_videos_are_brought_up_to_date(spark, store):
    rows = [("a", "Rice", "rice", "Pan Lab", "2022-02-01", "2022-02-02"), ("a", "Rice", "rice", "Pan Lab", "2022-02-01", "2022-02-03"),
            ("b", "Egg", "egg", "Pan Lab", "2022-02-01", None), ("c", "Milk", "milk", "Quiet Oven", "2022-02-01", "2022-02-09"),
            ("d", "Rice", "rice", "Quiet Oven", "2022-02-01", "2022-02-02")]

    def item(video_id, title, channel="Pan Lab", description="new"):
        return {"id": video_id, "title": title, "channel": channel, "description": description}

    # Made-up pages: an edit before the last load, edits after it, and hits that lack a text.
    landed = pages(spark, [
        {"requested_at": ts("2022-02-03 01:00:00"), "body": page_body([item("a", "Pasta"), item("b", "Quinoa"), item("c", "Pasta")])},
        {"requested_at": ts("2022-02-05 02:00:00"), "body": page_body([item("a", "Banana"), item("a", "Banana " + "x" * 500 + " egg", "New Kitchen"),
                                                                      item("b", "Nothing here"), item("x", "Egg")])},
        {"requested_at": ts("2022-02-06 02:00:00"), "body": page_body([item("a", "Pasta", description=""), item("d", "", "Pan Lab")])}])
    given = (usda(spark, []), date_dimension(spark), VOCAB, RUN)
    store.replace(RAW, bronze(spark, rows))
    build_star(store.read(RAW), *given, store)
    foods, channels = keys(store)
    edited = {row.video_id: tuple(row)[1:] for row in refresh_stored_videos(store, landed, *given).collect()}
    assert edited == {"a": (("Banana " + "x" * 500)[:500], "new", "New Kitchen", "banana,egg"), "b": ("Nothing here", "new", "Pan Lab", "")}
    assert sorted(r.mentioned_foods for r in store.read(RAW).collect()) == ["", "banana,egg", "banana,egg", "milk", "rice"]
    assert stored_like_a_full_build(store, given)
    now_foods, now_channels = keys(store)
    assert now_channels == channels | {"new kitchen": 3} and now_foods["rice"] == foods["rice"] and now_foods["banana"] > max(foods.values())
    before = sizes(store)
    assert refresh_stored_videos(store, landed, *given).count() == 0 and sizes(store) == before


def test_a_removed_channel_stays_away(spark, store):
    rows = [("a", "Rice", "rice", "Pan Lab", "2022-02-01", "2022-02-02"), ("a", "Rice", "rice", "Other Name", "2022-02-01", "2022-02-03"),
            ("b", "Egg", "egg,rice", "Quiet Oven", "2022-02-01", "2022-02-02"), ("c", "Milk", "milk", " pan lab", "2022-02-01", None),
            ("d", "Egg", "egg", "Quiet Oven", "2022-02-01", None), ("e", "Egg", "egg", None, "2022-02-01", None)]
    landed = pages(spark, [{"body": page_body([{"id": "d", "title": "Egg", "channel": "PAN LAB "}, {"id": "n", "title": "Egg", "channel": "Pan Lab"}])}])
    given = (usda(spark, []), date_dimension(spark), VOCAB, RUN)
    store.replace(RAW, bronze(spark, rows))
    store.replace(LEDGER, ledger(spark, ["a", "b"]))
    build_star(store.read(RAW), *given, store)
    foods, channels = keys(store)
    found = {row.food_name: tuple(row)[1:] for row in remove_channel(store, "pan lab", landed, *given).collect()}
    assert found == {"egg": (2, 1, 1, 1), "rice": (2, 1, 2, 2), "milk": (1, 0, 3, None)}
    assert sorted(r.video_id for r in store.read(RAW).collect()) == ["b", "e"]
    assert sorted(r.video_id for r in store.read(LEDGER).collect()) == ["a", "b", "c", "d", "n"]
    assert stored_like_a_full_build(store, given)
    assert keys(store) == ({name: foods[name] for name in ("egg", "rice")}, {"quiet oven": channels["quiet oven"]})
    before = sizes(store)
    remove_channel(store, "Pan Lab", landed, *given)
    assert sizes(store) == before
    assert load_bronze(store, landed, VOCAB, RUN, backfill=True).added.count() == 0


def test_new_days_are_read_alone_and_open_videos_are_tried_again(spark, store):
    rows = [("a", "t", "rice", "Pan Lab", "2022-02-01", "2022-02-02"), ("n", "t", "egg", None, "2022-02-01", "2022-02-02"),
            ("o", "t", "egg", "Pan Lab", "1970-01-01", None),
            ("a", "t", "banana", "Pan Lab", "2022-02-01", "2022-03-01"),      # has fact rows, so it isn't revisited
            ("n", "t", "", "New Kitchen", "2022-02-01", "2022-03-01"),        # now has a channel
            ("p", "t", "milk", "New Kitchen", "2022-02-28", "2022-03-01"), ("p", "t", "milk", "New Kitchen", "2022-02-28", "2022-03-01")]
    given = (usda(spark, []), date_dimension(spark), VOCAB, RUN)
    path = f"{store.root}/by_day"
    new_days.write_by_load_day(bronze(spark, rows), path)
    stored = spark.read.parquet(path)
    first = new_days.load_new_days(store, stored, day("2022-02-28"), *given)
    assert {tuple(row) for row in first.collect()} == {("n", "no_channel", day("2022-02-02")), ("o", "no_calendar_day", None)}
    plan = new_days.days_to_load(store, stored, day("2022-03-31"))._jdf.queryExecution().executedPlan().toString()
    assert "(load_day" in plan.split("PartitionFilters: ")[1].split("]")[0]

    second = new_days.load_new_days(store, stored, day("2022-03-31"), *given)
    assert [tuple(row) for row in second.collect()] == [("o", "no_calendar_day", None)]
    found = [row[:3] for row in by_name(store.read(FACT), store.read(FOODS), store.read(CHANNELS))]
    assert found == [("a", "rice", "pan lab"), ("n", "egg", "new kitchen"), ("p", "milk", "new kitchen")]
    assert {r.food_name for r in store.read(FOODS).collect()} == {"rice", "egg", "banana", "milk"}
    versions = {name: (store.latest_version(name), store.read(name).count()) for name in store.names()}
    new_days.load_new_days(store, stored, day("2022-04-30"), *given)
    assert versions == {name: (store.latest_version(name), store.read(name).count()) for name in store.names()}


def landed(at, *items):
    """A made-up page of (id, title, published) items."""
    return {"requested_at": ts(at), "body": page_body([{"id": v, "title": title, "published": p, "description": ""} for v, title, p in items])}


def test_replayed_runs_depend_on_each_other(spark, store):
    # Made-up pages: an old video, one found again, and a future one that moves the cursor past all others.
    rows = [landed("2026-03-01 02:05:00", ("a", "rice", "2026-02-28T10:00:00Z"), ("old", "rice", "2026-01-01T10:00:00Z")),
            landed("2026-03-02 02:05:00", ("a", "rice", "2026-02-28T10:00:00Z"), ("b", "egg", "2026-03-01T10:00:00Z"),
                   ("x", "nothing", "2026-03-01T10:00:00Z")),
            {"requested_at": ts("2026-03-03 02:05:00"), "http_status": 500},
            landed("2026-03-04 02:05:00", ("f", "milk", "2030-01-01T00:00:00Z"), ("c", "egg", "2026-03-03T10:00:00Z")),
            landed("2026-03-05 02:05:00", ("d", "egg", "2026-03-04T10:00:00Z"))]
    runs = replay_daily_runs(store, pages(spark, rows), VOCAB).orderBy("run_date").collect()
    assert [tuple(run) for run in runs] == [
        (day("2026-03-01"), ts("2026-02-22 02:00:00"), 1, 1, 1), (day("2026-03-02"), ts("2026-02-28 10:00:00"), 2, 1, 2),
        (day("2026-03-03"), ts("2026-03-01 10:00:00"), 0, 0, 2), (day("2026-03-04"), ts("2026-03-01 10:00:00"), 2, 2, 4),
        (day("2026-03-05"), ts("2030-01-01 00:00:00"), 0, 0, 4)]
    assert {r.video_id: str(r.loaded_at)[:10] for r in store.read(RAW).collect()} == {
        "a": "2026-03-01", "b": "2026-03-02", "f": "2026-03-04", "c": "2026-03-04"}
    assert store.read("processed_videos").count() == 4


def test_replayed_runs_follow_edited_publish_times(spark, store):
    # Made-up pages: "v" is too old when first found, and its later publish time then moves the cursor past "c".
    rows = [landed("2026-03-01 02:05:00", ("a", "rice", "2026-02-28T10:00:00Z")),
            landed("2026-03-02 02:05:00", ("v", "egg", "2026-02-25T10:00:00Z")),
            landed("2026-03-03 02:05:00", ("v", "egg", "2026-03-02T10:00:00Z")),
            landed("2026-03-04 02:05:00", ("c", "milk", "2026-03-01T10:00:00Z")),
            landed("2026-03-05 02:05:00", ("v", "egg", "2026-03-04T10:00:00Z")),
            landed("2026-03-06 02:05:00", ("d", "milk", "2026-03-03T10:00:00Z"))]
    runs = replay_daily_runs(store, pages(spark, rows), VOCAB).orderBy("run_date").collect()
    assert [tuple(run) for run in runs] == [
        (day("2026-03-01"), ts("2026-02-22 02:00:00"), 1, 1, 1), (day("2026-03-02"), ts("2026-02-28 10:00:00"), 0, 0, 1),
        (day("2026-03-03"), ts("2026-02-28 10:00:00"), 1, 1, 2), (day("2026-03-04"), ts("2026-03-02 10:00:00"), 0, 0, 2),
        (day("2026-03-05"), ts("2026-03-02 10:00:00"), 1, 0, 2), (day("2026-03-06"), ts("2026-03-02 10:00:00"), 1, 1, 3)]
    assert {r.video_id: (str(r.published_at), str(r.loaded_at)) for r in store.read(RAW).collect()} == {
        "a": ("2026-02-28 10:00:00", "2026-03-01 02:00:00"), "v": ("2026-03-02 10:00:00", "2026-03-03 02:00:00"),
        "d": ("2026-03-03 10:00:00", "2026-03-06 02:00:00")}


def test_replaying_many_days_takes_no_job_per_day(spark, store):
    days = [ts("2025-01-02 02:05:00") + timedelta(days=n) for n in range(60)]
    rows = [landed(str(at), (f"v{n}", "rice", f"{at - timedelta(days=1):%Y-%m-%dT%H:%M:%SZ}")) for n, at in enumerate(days)]  # made up
    spark.sparkContext.setJobGroup("replay", "many days")
    try:
        runs = replay_daily_runs(store, pages(spark, rows), VOCAB)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("replay")
    assert 0 < len(jobs) < len(days)
    assert [run.total_videos for run in runs.orderBy("run_date").collect()] == list(range(1, 61))
