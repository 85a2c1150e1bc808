"""Ready-to-run jobs over a folder of source tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs
that write tables create a fresh ``TableStore`` under the shared scratch
folder (``spark.checkpoint.dir``), seed it from the source folder where they
append to existing tables, and return what they wrote, read back.  Jobs
with a run time use the scheduled daily run of 2026-08-02 02:00 UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionlens.operators import approx, audits, cube, documents, gaps, history, ingest, inner_words, links, marts, nutrients, quality, reports, sketches
from mentionlens.operators.dimensions import build_dim_channels as _dim_channels
from mentionlens.operators.dimensions import build_dim_foods as _dim_foods
from mentionlens.operators.dimensions import channel_stats
from mentionlens.operators.facts import fact_time_slice as _fact_slice
from mentionlens.plans import bronze, replay
from mentionlens.plans.inputs import SourceTables
from mentionlens.plans.star import FACT, Star, build_star
from mentionlens.session import RUN_TS, new_run_folder
from mentionlens.sources import search_pages
from mentionlens.sources.tables import TableStore
from mentionlens.streaming import reach as stream_reach
from mentionlens.streaming.ingest import ingest_pages_stream
from mentionlens.streaming.sources import read_stream
from mentionlens.streaming.star import star_refresh_stream

FACT_SLICE = ("2024-01-01 00:00:00", "2024-07-01 00:00:00")


def _star(tables: SourceTables, store: TableStore | None = None) -> Star:
    return build_star(tables.raw_videos, tables.usda_foods, tables.calendar_days, tables.vocabulary,
                      RUN_TS, store)


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_folder(spark, label))


def _seeded_store(spark: SparkSession, tables: SourceTables, label: str) -> TableStore:
    """A fresh store whose bronze table and ledger start as copies of the source folder's."""
    store = _store(spark, label)
    store.seed(bronze.RAW, tables.raw_videos)
    store.seed(bronze.LEDGER, tables.processed_videos)
    return store


# -- ingest ----------------------------------------------------------------------------

def parse_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten landed search pages into one row per returned video item."""
    return search_pages.parse_search_results(SourceTables(spark, tables_dir).search_responses)


def quarantine_bad_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages that yield no usable items, with the reason."""
    return search_pages.quarantine_bad_responses(SourceTables(spark, tables_dir).search_responses)


def match_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag search hits with the lexicon keywords their text contains (substring matching)."""
    t = SourceTables(spark, tables_dir)
    return ingest.match_keywords(t.search_responses, t.vocabulary)


def whole_word_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag search hits counting only whole-word keyword occurrences."""
    t = SourceTables(spark, tables_dir)
    return ingest.match_keywords(t.search_responses, t.vocabulary, whole_word=True)


def high_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incremental cursor of the daily run."""
    return ingest.high_watermark(SourceTables(spark, tables_dir).raw_videos, RUN_TS)


def extract_new_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One shaped bronze candidate per tagged video published since the cursor."""
    t = SourceTables(spark, tables_dir)
    return ingest.extract_new_videos(t.search_responses, t.vocabulary,
                                     ingest.watermark_value(t.raw_videos, RUN_TS))


def _load(spark: SparkSession, tables_dir: str, backfill: bool) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    store = _seeded_store(spark, t, "history-load" if backfill else "daily-load")
    return bronze.load_bronze(store, t.search_responses, t.vocabulary, RUN_TS, backfill=backfill).added


def load_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily idempotent ingest into a copy of bronze and the ledger; returns the rows added."""
    return _load(spark, tables_dir, backfill=False)


def backfill_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History ingest ignoring the cursor; returns the rows added."""
    return _load(spark, tables_dir, backfill=True)


def missed_by_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged videos older than the cursor that no table holds."""
    t = SourceTables(spark, tables_dir)
    return ingest.missed_by_watermark(t.search_responses, t.raw_videos, t.processed_videos, t.vocabulary, RUN_TS)


def search_phrase_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search phrase: pages, usable pages, hits, tagged hits, tagged and new videos."""
    t = SourceTables(spark, tables_dir)
    return ingest.search_phrase_yield(t.search_responses, t.raw_videos, t.processed_videos, t.vocabulary)


def ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids held by only one of bronze and the ledger."""
    t = SourceTables(spark, tables_dir)
    return audits.ledger_reconciliation(t.raw_videos, t.processed_videos)


def dedupe_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair bronze to one row per video (latest load); writes the repaired table."""
    t = SourceTables(spark, tables_dir)
    store = _store(spark, "dedupe-bronze")
    store.replace(bronze.RAW, audits.dedupe_bronze(t.raw_videos))
    return store.read(bronze.RAW)


def document_term_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag free-text documents with the food vocabulary."""
    t = SourceTables(spark, tables_dir)
    return documents.document_term_mentions(t.documents, t.vocabulary)


def whole_word_document_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag free-text documents counting only whole-word keyword occurrences."""
    t = SourceTables(spark, tables_dir)
    return documents.document_term_mentions(t.documents, t.vocabulary, whole_word=True)


# -- silver -----------------------------------------------------------------------------

def stage_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned bronze videos with calendar parts and split keyword lists."""
    return SourceTables(spark, tables_dir).stage


def food_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per video and canonical food."""
    return SourceTables(spark, tables_dir).mentions


def keyword_provenance_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keyword tags that the stored text no longer supports."""
    return audits.keyword_provenance_audit(SourceTables(spark, tables_dir).raw_videos)


def nutrients_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nutrient record per normalised food name."""
    return nutrients.nutrients_by_name(SourceTables(spark, tables_dir).usda_foods)


def nutrient_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names backed by several nutrient records."""
    return nutrients.nutrient_name_conflicts(SourceTables(spark, tables_dir).usda_foods)


# -- star schema ------------------------------------------------------------------------

def build_dim_foods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full build of the food dimension, written and read back."""
    t = SourceTables(spark, tables_dir)
    store = _store(spark, "dim-foods")
    store.replace("dim_foods", _dim_foods(t.mentions, t.usda_foods, t.vocabulary))
    return store.read("dim_foods")


def build_dim_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full build of the channel dimension, written and read back."""
    t = SourceTables(spark, tables_dir)
    store = _store(spark, "dim-channels")
    store.replace("dim_channels", _dim_channels(t.stage, RUN_TS))
    return store.read("dim_channels")


def build_fact_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full build of dimensions and the fact (laid out by published_at); returns the fact."""
    return _star(SourceTables(spark, tables_dir), _store(spark, "fact")).fact


def build_food_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full build of the star and the ranked food mart; returns the mart."""
    return _star(SourceTables(spark, tables_dir), _store(spark, "mart")).mart


def fact_time_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows published in the first half of 2024, read from the stored, clustered fact."""
    store = _store(spark, "fact-slice")
    _star(SourceTables(spark, tables_dir), store)
    return _fact_slice(store.read(FACT), *FACT_SLICE)


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scheduled run into a fresh store seeded with bronze and the ledger.

    The source tables break the bronze not-null and uniqueness rules by design,
    so this report-returning job records failures in the written rule report
    instead of raising; ``bronze.daily_refresh`` raises by default.
    """
    t = SourceTables(spark, tables_dir)
    store = _seeded_store(spark, t, "daily-refresh")
    return bronze.daily_refresh(store, t.search_responses, t.usda_foods, t.calendar_days, t.vocabulary,
                                RUN_TS, raise_on_failure=False)


# -- reports ------------------------------------------------------------------------------

def top_foods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best-ranked foods with reach, protein and calories (nothing stored)."""
    return marts.top_foods(SourceTables(spark, tables_dir).mart)


def ranked_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every food of the stored mart, the most mentioned first."""
    return marts.ranked_report(_star(SourceTables(spark, tables_dir), _store(spark, "ranked-report")).mart)


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct videos and channels per year, food and channel, with every subtotal."""
    return cube.dashboard_cube(SourceTables(spark, tables_dir).dated_mentions)


def build_channel_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state that each channel had after a load day, written and read back."""
    store = _store(spark, "channel-history")
    store.replace("channel_history", history.channel_history(SourceTables(spark, tables_dir).stage))
    return store.read("channel_history")


def vocabulary_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more common each word is in videos without a keyword than in tagged ones."""
    t = SourceTables(spark, tables_dir)
    return gaps.vocabulary_gaps(t.search_responses, t.vocabulary)


def keywords_inside_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longer words in which keywords are found, and the videos that owe a food to them alone."""
    t = SourceTables(spark, tables_dir)
    return inner_words.keywords_inside_words(t.raw_videos, t.vocabulary)


def linked_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web sites linked from videos, by the foods that the videos mention."""
    t = SourceTables(spark, tables_dir)
    return links.linked_sites(t.stage, t.mentions)


def food_nutrient_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean nutrients of all records whose description names a food."""
    t = SourceTables(spark, tables_dir)
    return nutrients.food_nutrient_profiles(t.usda_foods, t.vocabulary)


def replay_daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild bronze and ledger by repeating every past daily load; one summary row per run."""
    t = SourceTables(spark, tables_dir)
    return replay.replay_daily_runs(_store(spark, "replay"), t.search_responses, t.vocabulary)


def rolling_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated reach of foods in the year up to each month's end, read from stored daily sketches alone."""
    t = SourceTables(spark, tables_dir)
    store = _store(spark, "reach-sketches")
    store.replace("daily_reach", sketches.daily_sketches(t.dated_mentions))
    return sketches.reach_between(store.read("daily_reach"), sketches.trailing_years(t.calendar_days))


def macronutrient_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.macronutrient_mentions(SourceTables(spark, tables_dir).mart)


def top_actual_foods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_actual_foods(SourceTables(spark, tables_dir).mart)


def overlooked_foods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.overlooked_foods(SourceTables(spark, tables_dir).mart)


def protein_vs_carbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.protein_vs_carbs(SourceTables(spark, tables_dir).mart)


def foods_without_nutrients(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(SourceTables(spark, tables_dir))
    return reports.foods_without_nutrients(star.foods, star.mart)


def top_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(SourceTables(spark, tables_dir))
    return reports.top_channels(star.fact, star.channels)


def yearly_food_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    star = _star(t)
    return reports.yearly_food_trend(star.fact, star.mart, t.calendar_days)


def fastest_growing_foods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten foods whose yearly video reach grows fastest (least-squares slope over calendar years)."""
    t = SourceTables(spark, tables_dir)
    star = _star(t)
    return reports.fastest_growing_foods(reports.yearly_food_trend(star.fact, star.mart, t.calendar_days))


def new_channels_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return reports.new_channels_by_month(channel_stats(t.stage))


def monthly_food_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_food_trend(SourceTables(spark, tables_dir).mentions)


def food_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.food_cooccurrence(SourceTables(spark, tables_dir).mentions)


def foods_per_video_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.foods_per_video_histogram(SourceTables(spark, tables_dir).mentions)


def category_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return reports.category_share_by_year(t.mentions, t.vocabulary)


def food_rank_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.food_rank_by_year(SourceTables(spark, tables_dir).mentions)


def channel_food_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return reports.channel_food_profile(t.stage, t.mentions)


def top_foods_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return reports.top_foods_per_channel(t.stage, t.mentions)


def channel_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.channel_activity(SourceTables(spark, tables_dir).stage)


def channel_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.channel_spelling_variants(SourceTables(spark, tables_dir).stage)


def publishing_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return reports.publishing_by_weekday(t.stage, t.mentions)


def load_lag_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.load_lag_by_month(SourceTables(spark, tables_dir).raw_videos)


# -- approximate ----------------------------------------------------------------------------

def approx_food_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return approx.approx_food_reach(t.stage, t.vocabulary)


def approx_top_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_channels(SourceTables(spark, tables_dir).stage)


def approx_load_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_load_lag_quantiles(SourceTables(spark, tables_dir).raw_videos)


def approx_distinct_channels_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_channels_by_year(SourceTables(spark, tables_dir).stage)


# -- data rules -------------------------------------------------------------------------------

def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 58 rules over a fresh full build of the star schema."""
    t = SourceTables(spark, tables_dir)
    star = _star(t, _store(spark, "quality"))
    return quality.quality_report({
        "raw_videos": t.raw_videos, "usda_foods": t.usda_foods, "calendar_days": t.calendar_days,
        "food_mentions": star.mentions, "dim_foods": star.foods, "dim_channels": star.channels,
        "fact_mentions": star.fact, "food_mart": star.mart})


def check_bronze_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_bronze_not_null(SourceTables(spark, tables_dir).raw_videos)


def check_source_uniques(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return quality.check_source_uniques(t.raw_videos, t.usda_foods, t.calendar_days)


def check_mention_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return quality.check_mention_values(t.mentions, t.calendar_days)


def check_star_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    star = _star(t, _store(spark, "integrity"))
    return quality.check_star_integrity(star.fact, star.foods, star.channels, t.calendar_days, star.mart)


def check_bronze_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_freshness(SourceTables(spark, tables_dir).raw_videos, "loaded_at", RUN_TS)



# -- streaming ----------------------------------------------------------------------------------

def _source_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_ingest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed pages into a copy of bronze and the ledger; returns the bronze rows added."""
    t = SourceTables(spark, tables_dir)
    store = _seeded_store(spark, t, "stream-ingest")
    pages = read_stream(spark, _source_path(tables_dir, "search_responses"), t.search_responses.schema,
                        store=store)
    ingest_pages_stream(pages, store, t.vocabulary, f"{store.root}/_checkpoints/ingest").awaitTermination()
    return store.read(bronze.RAW).join(t.raw_videos.select("video_id"), "video_id", "left_anti")


def _counts_table(store: TableStore, name: str, schema: str) -> DataFrame:
    if store.exists(name):
        return store.read(name)
    return store.spark.createDataFrame([], schema)


def stream_food_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream bronze rows and keep distinct videos per food; returns the final counts."""
    t = SourceTables(spark, tables_dir)
    store = _store(spark, "stream-reach")
    raw = read_stream(spark, _source_path(tables_dir, "raw_videos"), t.raw_videos.schema, store=store)
    stream_reach.food_reach_stream(raw, store, t.vocabulary, f"{store.root}/_checkpoints/reach").awaitTermination()
    return _counts_table(store, stream_reach.REACH, "food_name string, videos long")


def stream_daily_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream bronze rows and keep distinct videos per publish day and food; returns the final counts."""
    t = SourceTables(spark, tables_dir)
    store = _store(spark, "stream-daily")
    raw = read_stream(spark, _source_path(tables_dir, "raw_videos"), t.raw_videos.schema, store=store)
    stream_reach.daily_mentions_stream(raw, store, t.vocabulary, f"{store.root}/_checkpoints/daily").awaitTermination()
    return _counts_table(store, stream_reach.DAILY, "published_date date, food_name string, videos long")


def stream_star_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream bronze rows through the incremental star loads; returns the final mart."""
    t = SourceTables(spark, tables_dir)
    store = _store(spark, "stream-star")
    raw = read_stream(spark, _source_path(tables_dir, "raw_videos"), t.raw_videos.schema, store=store)
    star_refresh_stream(raw, store, t.usda_foods, t.calendar_days, t.vocabulary, RUN_TS,
                        f"{store.root}/_checkpoints/star").awaitTermination()
    return store.read("food_mart")
