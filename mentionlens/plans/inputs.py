"""Lazy access to a folder of source tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mentionlens.operators.facts import dated_mentions
from mentionlens.operators.marts import mart_by_name
from mentionlens.operators.staging import food_mentions, stage_videos
from mentionlens.schemas import SOURCE_SCHEMAS
from mentionlens.sources.tables import read_source
from mentionlens.vocabulary import Vocabulary


class SourceTables:
    """The source tables of one folder, read on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.tables_dir, name, SOURCE_SCHEMAS.get(name))

    @cached_property
    def search_responses(self) -> DataFrame:
        return self.table("search_responses")

    @cached_property
    def raw_videos(self) -> DataFrame:
        return self.table("raw_videos")

    @cached_property
    def processed_videos(self) -> DataFrame:
        return self.table("processed_videos")

    @cached_property
    def usda_foods(self) -> DataFrame:
        return self.table("usda_foods")

    @cached_property
    def calendar_days(self) -> DataFrame:
        return self.table("calendar_days")

    @cached_property
    def food_lexicon(self) -> DataFrame:
        return self.table("food_lexicon")

    @cached_property
    def documents(self) -> DataFrame:
        return self.table("documents")

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary.from_lexicon(self.food_lexicon)

    # Silver views over bronze --------------------------------------------------

    @cached_property
    def stage(self) -> DataFrame:
        return stage_videos(self.raw_videos)

    @cached_property
    def mentions(self) -> DataFrame:
        return food_mentions(self.stage, self.vocabulary)

    @cached_property
    def dated_mentions(self) -> DataFrame:
        return dated_mentions(self.mentions, self.stage, self.calendar_days)

    @cached_property
    def mart(self) -> DataFrame:
        """The ranked foods without keys, for reports that store nothing."""
        return mart_by_name(self.dated_mentions, self.usda_foods, self.vocabulary)
