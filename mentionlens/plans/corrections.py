"""Carrying changes of stored videos through to the star schema.

Incremental loads never revisit a video that has fact rows. When stored rows change, the mentions and fact rows of the
changed videos are built anew and take the place of the old ones; all other rows, and all food and channel keys, stay.
Bronze is replaced last, so a correction that stopped half-way is simply repeated by the next run.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.keys import first_per_key
from mentionlens.functions.text import keyword_hits, normalize_name, search_text, with_keyword_hits
from mentionlens.operators.dimensions import build_dim_foods, corrected_channels
from mentionlens.operators.facts import build_fact_mentions
from mentionlens.operators.ingest import CHANNEL_LIMIT, DESCRIPTION_LIMIT, TITLE_LIMIT
from mentionlens.operators.marts import build_food_mart
from mentionlens.operators.staging import food_mentions, stage_videos
from mentionlens.plans.bronze import LEDGER, RAW
from mentionlens.plans.star import CHANNELS, FACT, FOODS, MART, MENTIONS
from mentionlens.sources.search_pages import page_hits
from mentionlens.sources.tables import TableStore, insert_if_absent
from mentionlens.vocabulary import Vocabulary


def missing_keywords(vocab: Vocabulary) -> Column:
    """Keywords that a bronze row's title and description contain but its ``mentioned_foods`` lacks."""
    listed = F.transform(F.split(F.coalesce("mentioned_foods", F.lit("")), ","), normalize_name)
    found = keyword_hits(search_text(F.col("title"), F.col("description")), vocab.keywords)
    return F.array_except(found, listed)


def with_keywords_added(raw_videos: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Bronze rows with missing keywords added at the end of ``mentioned_foods``; nothing is removed."""
    listed = F.regexp_replace("mentioned_foods", ",$", "")
    before = F.when(listed != "", F.array(listed)).otherwise(F.array().cast("array<string>"))
    with_missing = raw_videos.select("*", F.inline_outer(F.array(F.struct(missing_keywords(vocab).alias("_missing")))))
    tags = F.when(F.size("_missing") > 0, F.array_join(F.concat(before, "_missing"), ",")).otherwise(F.col("mentioned_foods"))
    return with_missing.withColumn("mentioned_foods", tags).select(*raw_videos.columns)


def replace_mentions(store: TableStore, ids: DataFrame, changed: DataFrame, usda_foods: DataFrame, calendar: DataFrame,
                     vocab: Vocabulary, run_ts: str | datetime) -> None:
    """Put the mentions and fact rows of the videos in ``ids`` in place of the stored ones, then rebuild the mart.

    ``changed`` holds all bronze rows of those videos as they are now; a video without rows is gone. Foods that are
    mentioned for the first time get new keys, and foods that no video mentions any more leave the dimension. The
    channel dimension stays as it is.
    """
    stage = stage_videos(changed)
    mentions = food_mentions(stage, vocab)
    store.replace(MENTIONS, store.read(MENTIONS).join(ids, "video_id", "left_anti").unionByName(mentions))
    names = store.read(MENTIONS).select("food_name").distinct()
    stored = store.read(FOODS)
    kept = stored.join(names.withColumnRenamed("food_name", "food_name_normalized"), "food_name_normalized", "left_semi")
    store.replace(FOODS, kept.select(*stored.columns).unionByName(build_dim_foods(names, usda_foods, vocab, existing=stored)))
    fact = build_fact_mentions(mentions, stage, store.read(FOODS), store.read(CHANNELS), calendar, run_ts)
    store.replace(FACT, store.read(FACT).join(ids, "video_id", "left_anti").unionByName(fact), sort_by="published_at")
    store.replace(MART, build_food_mart(store.read(FACT), store.read(FOODS), calendar))


def retag_bronze(store: TableStore, usda_foods: DataFrame, calendar: DataFrame, vocab: Vocabulary,
                 run_ts: str | datetime) -> DataFrame:
    """Bring stored videos up to today's vocabulary, in bronze and in the star built from it.

    Returns the video_id, food_name and published_date of each mention gained. Only videos with a new keyword are built
    anew. A second run finds nothing to add and writes nothing.
    """
    raw = store.read(RAW)
    ids = raw.where(F.size(missing_keywords(vocab)) > 0).select("video_id").distinct().checkpoint()
    given = raw.join(ids, "video_id", "left_semi").checkpoint()
    changed = with_keywords_added(given, vocab)
    gained = (food_mentions(stage_videos(changed), vocab)
              .join(food_mentions(stage_videos(given), vocab), ["video_id", "food_name"], "left_anti")
              .select("video_id", "food_name", "published_date").checkpoint())
    if not ids.isEmpty():
        replace_mentions(store, ids, changed, usda_foods, calendar, vocab, run_ts)
        store.replace(RAW, with_keywords_added(raw, vocab))
    return gained


def correct_channels(store: TableStore, ids: DataFrame, updated: DataFrame, run_ts: str | datetime) -> None:
    """Compute the channels anew that videos in ``ids`` have in stored bronze or in its ``updated`` rows."""
    rows = store.read(RAW).select("video_id", "channel_title", "title", "published_at").unionByName(
        updated.select("video_id", "channel_title", "title", "published_at")).join(ids, "video_id", "left_semi")
    names = rows.select(normalize_name(F.col("channel_title")).alias("channel_title_normalized"))
    touched = names.where(F.col("channel_title_normalized").isNotNull()).distinct().checkpoint()
    store.replace(CHANNELS, corrected_channels(store.read(CHANNELS), stage_videos(updated), touched, run_ts))


def newest_texts(pages: DataFrame, raw_videos: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Per stored video, the bronze texts and keywords of the last hit landed after the video was last loaded.

    Hits without a title, description or channel say nothing about an edit and are passed over.
    """
    loaded = raw_videos.where(F.col("video_id").isNotNull()).groupBy("video_id").agg(F.max("loaded_at").alias("_loaded"))
    whole = page_hits(pages).where("title <> '' and description <> '' and channel_title <> ''")
    later = whole.join(loaded, "video_id").where(F.col("_loaded").isNull() | (F.col("requested_at") > F.col("_loaded")))
    last = first_per_key(later, ["video_id"], [F.col(name).desc() for name in ("requested_at", "response_id", "item_pos")])
    tagged = with_keyword_hits(last, search_text(F.col("title"), F.col("description")), "keywords", vocab.keywords)
    return tagged.select("video_id", F.substring("title", 1, TITLE_LIMIT).alias("title"),
                         F.substring("description", 1, DESCRIPTION_LIMIT).alias("description"),
                         F.substring("channel_title", 1, CHANNEL_LIMIT).alias("channel_title"),
                         F.array_join("keywords", ",").alias("mentioned_foods"))


def refresh_stored_videos(store: TableStore, pages: DataFrame, usda_foods: DataFrame, calendar: DataFrame, vocab: Vocabulary,
                          run_ts: str | datetime) -> DataFrame:
    """Bring stored videos up to date with edits of their title, description or channel that later pages show.

    All rows of an edited video take the new texts, and the keywords found in them; daily loads only add videos. Returns
    each edited video with its four new values. A second run finds no difference and writes nothing.
    """
    raw, texts = store.read(RAW), ("title", "description", "channel_title")
    newest = newest_texts(pages, raw, vocab).checkpoint()
    new = {name: F.col(f"_new.{name}") for name in (*texts, "mentioned_foods")}
    both = raw.join(newest.select("video_id", F.struct(*new).alias("_new")), "video_id")
    differs = reduce(or_, (~F.col(name).eqNullSafe(new[name]) for name in texts))
    edited = newest.join(both.where(differs).select("video_id"), "video_id", "left_semi").checkpoint()
    if not edited.isEmpty():
        found = raw.join(edited.select("video_id", F.struct(*new).alias("_new")), "video_id", "left")
        updated = found.withColumns({name: F.when(F.col("_new").isNull(), F.col(name)).otherwise(value) for name, value in new.items()})
        replace_bronze(store, edited.select("video_id"), updated.select(*raw.columns), usda_foods, calendar, vocab, run_ts)
    return edited


def replace_bronze(store: TableStore, ids: DataFrame, updated: DataFrame, usda_foods: DataFrame, calendar: DataFrame,
                   vocab: Vocabulary, run_ts: str | datetime) -> None:
    """Store ``updated`` bronze, in which only the videos in ``ids`` differ, after correcting the star for them."""
    correct_channels(store, ids, updated, run_ts)
    replace_mentions(store, ids, updated.join(ids, "video_id", "left_semi"), usda_foods, calendar, vocab, run_ts)
    store.replace(RAW, updated)


def remove_channel(store: TableStore, channel: str, pages: DataFrame, usda_foods: DataFrame, calendar: DataFrame,
                   vocab: Vocabulary, run_ts: str | datetime) -> DataFrame:
    """Delete the videos of a channel for good: from bronze, dimensions, fact and mart.

    They are all videos that name the channel in bronze or in a landed page; case and outer spaces don't matter. Their
    ids go to the ledger first, so that no later load brings them back from the pages, which stay. Returns each food's
    videos and rank before and after. A second run writes nothing.
    """
    raw, before = store.read(RAW), store.read(MART)
    named = raw.select("video_id", "channel_title").unionByName(page_hits(pages).select("video_id", "channel_title"))
    ids = named.where(F.col("video_id").isNotNull() & (normalize_name(F.col("channel_title")) == normalize_name(F.lit(channel)))
                      ).select("video_id").distinct().checkpoint()
    unlisted = insert_if_absent(store.read(LEDGER), ids, "video_id").withColumn("processing_status", F.lit("REMOVED")).checkpoint()
    if not unlisted.isEmpty():
        store.append(LEDGER, unlisted)
    if not raw.join(ids, "video_id", "left_semi").isEmpty():
        replace_bronze(store, ids, raw.join(ids, "video_id", "left_anti").select(*raw.columns), usda_foods, calendar, vocab, run_ts)
    counts = {"video_mention_count": "videos", "mention_rank": "rank"}
    old, new = (mart.select("food_name", *(F.col(name).alias(f"{short}_{when}") for name, short in counts.items()))
                for mart, when in ((before, "before"), (store.read(MART), "after")))
    return old.join(new, "food_name", "left").select("food_name", "videos_before", F.coalesce("videos_after", F.lit(0)).alias("videos_after"),
                                                     "rank_before", "rank_after")
