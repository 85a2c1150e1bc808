"""Building and refreshing the star schema: food and channel dimensions, fact, mart.

A full build numbers keys from 1; an incremental load appends only new
foods, channels and videos and keeps every stored key.  With a ``TableStore``
the mentions are written once as a silver table (the dimensions, the fact and
the data rules all read them, and they cost an explode and a shuffle to
derive), each dimension is written and read back before the fact is built,
so the fact joins stored keys rather than re-deriving them, and the fact is
laid out by ``published_at`` for time-range reads.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.operators.dimensions import (build_dim_channels, build_dim_foods, upsert_dim_channels,
                                              upsert_dim_foods)
from mentionlens.operators.facts import build_fact_mentions
from mentionlens.operators.marts import build_food_mart
from mentionlens.operators.staging import explode_terms, food_mentions, stage_videos
from mentionlens.sources.tables import TableStore, insert_if_absent
from mentionlens.vocabulary import Vocabulary

FOODS, CHANNELS, FACT, MART = "dim_foods", "dim_channels", "fact_mentions", "food_mart"
MENTIONS = "food_mentions"


@dataclass
class Star:
    stage: DataFrame
    mentions: DataFrame
    foods: DataFrame
    channels: DataFrame
    fact: DataFrame
    mart: DataFrame


def build_star(raw_videos: DataFrame, usda_foods: DataFrame, calendar: DataFrame, vocab: Vocabulary,
               run_ts: str | datetime, store: TableStore | None = None) -> Star:
    """Full build of every star table from bronze; written to ``store`` when given."""
    stage = stage_videos(raw_videos)
    mentions = food_mentions(stage, vocab)
    if store is not None:
        store.replace(MENTIONS, mentions)
        mentions = store.read(MENTIONS)
    foods = build_dim_foods(mentions, usda_foods, vocab)
    channels = build_dim_channels(stage, run_ts)
    if store is not None:
        store.replace(FOODS, foods)
        store.replace(CHANNELS, channels)
        foods, channels = store.read(FOODS), store.read(CHANNELS)
    fact = build_fact_mentions(mentions, stage, foods, channels, calendar, run_ts)
    if store is not None:
        store.replace(FACT, fact, sort_by="published_at")
        fact = store.read(FACT)
    mart = build_food_mart(fact, foods, calendar)
    if store is not None:
        store.replace(MART, mart)
        mart = store.read(MART)
    return Star(stage, mentions, foods, channels, fact, mart)


@dataclass
class Increment:
    """Rows one incremental load appended, and the star after it."""

    foods: DataFrame
    channels: DataFrame
    fact: DataFrame
    star: Star


def videos_without_facts(stage: DataFrame, fact: DataFrame) -> DataFrame:
    """Distinct staged video ids with no fact row yet: new videos and ones to retry."""
    ids = stage.select("video_id").where(F.col("video_id").isNotNull()).distinct()
    return insert_if_absent(fact, ids, "video_id")


def load_star_increment(raw_videos: DataFrame, usda_foods: DataFrame, calendar: DataFrame,
                        vocab: Vocabulary, run_ts: str | datetime, store: TableStore,
                        refresh_existing: bool = False) -> Increment:
    """Append new foods, channels and video mentions to a stored star, then rebuild the mart.

    By default stored rows never change: known foods and channels keep their
    keys and frozen values, and a video with any fact row is not revisited.
    ``refresh_existing=True`` instead replaces both dimensions with a Type 1
    merge (stored keys and created_at kept, values recomputed).

    Key columns of bronze are scanned; text is read only for new work: new food
    names come from one exploded column, new channels are aggregated over their
    own rows only, and mentions and fact rows are built only for videos without
    fact rows.  Added rows are checkpointed before they are appended to the
    table they were computed against.
    """
    stage = stage_videos(raw_videos)
    names = explode_terms(stage.select("video_id", "extracted_foods")).select(
        vocab.canonical(F.col("term")).alias("food_name"))
    added_foods = build_dim_foods(names, usda_foods, vocab, existing=store.read(FOODS))
    added_channels = build_dim_channels(stage, run_ts, existing=store.read(CHANNELS))
    if refresh_existing:
        store.replace(FOODS, upsert_dim_foods(store.read(FOODS), names, usda_foods, vocab))
        store.replace(CHANNELS, upsert_dim_channels(store.read(CHANNELS), stage, run_ts))
    else:
        store.append(FOODS, added_foods)
        store.append(CHANNELS, added_channels)
    foods, channels = store.read(FOODS), store.read(CHANNELS)
    todo = videos_without_facts(stage, store.read(FACT)).checkpoint(eager=True)
    rows = stage.join(todo, "video_id", "left_semi")
    mentions = food_mentions(rows, vocab).checkpoint(eager=True)
    known = store.read(MENTIONS).select("video_id", "food_name")  # videos tried again have theirs already
    store.append(MENTIONS, mentions.join(known, ["video_id", "food_name"], "left_anti").checkpoint(eager=True))
    added_fact = build_fact_mentions(mentions, rows, foods, channels, calendar, run_ts).checkpoint(eager=True)
    store.append(FACT, added_fact, sort_by="published_at")
    fact = store.read(FACT)
    store.replace(MART, build_food_mart(fact, foods, calendar))
    star = Star(stage, store.read(MENTIONS), foods, channels, fact, store.read(MART))
    return Increment(added_foods, added_channels, added_fact, star)


def refresh_star(raw_videos: DataFrame, usda_foods: DataFrame, calendar: DataFrame, vocab: Vocabulary,
                 run_ts: str | datetime, store: TableStore) -> Star:
    """The daily star step: a full build when nothing is stored yet, else an incremental load."""
    if all(store.exists(name) for name in (FOODS, CHANNELS, FACT)):
        return load_star_increment(raw_videos, usda_foods, calendar, vocab, run_ts, store).star
    return build_star(raw_videos, usda_foods, calendar, vocab, run_ts, store)
