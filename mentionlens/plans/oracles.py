"""Full DuckDB reference queries, composed from the step SQL kept beside each operator.

Each step's SQL names its inputs as relations (``stage_videos``,
``food_mentions``, ``dim_foods`` ...).  ``with_views`` puts every step in
front of a query as a common table expression, in dependency order, so a
query over the source tables (registered as views under their names) can
use any of them.  ``ORACLE_SQL`` maps job names to complete queries.
"""

from __future__ import annotations

import re

from mentionlens.operators import audits, cube, dimensions, documents, facts, gaps, history, ingest, inner_words, links, marts
from mentionlens.operators import nutrients, quality, reports, staging
from mentionlens.plans import bronze
from mentionlens.sources import search_pages
from mentionlens.streaming import reach

STEP_VIEWS: tuple[tuple[str, str], ...] = (
    ("landed_pages", search_pages.LANDED_PAGES_SQL),
    ("page_reasons", search_pages.PAGE_REASONS_SQL),
    ("search_hits", search_pages.SEARCH_HITS_SQL),
    ("search_keywords", ingest.SEARCH_KEYWORDS_SQL),
    ("tagged_hits", ingest.TAGGED_HITS_SQL),
    ("high_watermark", ingest.HIGH_WATERMARK_SQL),
    ("stage_videos", staging.STAGE_VIDEOS_SQL),
    ("food_mentions", staging.FOOD_MENTIONS_SQL),
    ("current_videos", staging.CURRENT_VIDEOS_SQL),
    ("nutrients_by_name", nutrients.NUTRIENTS_BY_NAME_SQL),
    ("dim_foods", dimensions.DIM_FOODS_SQL),
    ("channel_stats", dimensions.CHANNEL_STATS_SQL),
    ("dim_channels", dimensions.DIM_CHANNELS_SQL),
    ("fact_mentions", facts.FACT_MENTIONS_SQL),
    ("food_mart", marts.FOOD_MART_SQL),
    ("video_channels", reports.VIDEO_CHANNELS_SQL),
)


def with_views(body: str, extra: tuple[tuple[str, str], ...] = ()) -> str:
    """``body`` preceded by every step view (and ``extra`` ones) as common table expressions."""
    views = ",\n".join(f"{name} AS (\n{sql.strip()}\n)" for name, sql in STEP_VIEWS + extra)
    return f"WITH {views}\nSELECT * FROM (\n{body.strip()}\n) AS result"


def _load(candidates_sql: str) -> str:
    return with_views(bronze.LOAD_BRONZE_SQL, (("bronze_candidates", candidates_sql),))


STAR_CHAIN = ("stage_videos", "food_mentions", "current_videos", "dim_foods", "channel_stats", "dim_channels",
              "fact_mentions", "food_mart")


def _over_updated_bronze(sql: str) -> str:
    """Step SQL re-pointed at bronze after a load: star views get an ``_updated`` suffix."""
    sql = re.sub(r"\braw_videos\b", "raw_updated", sql)
    for name in STAR_CHAIN:
        sql = re.sub(rf"\b{name}\b", f"{name}_updated", sql)
    return sql


def _daily_refresh() -> str:
    steps = dict(STEP_VIEWS)
    updated = tuple((f"{name}_updated", _over_updated_bronze(steps[name])) for name in STAR_CHAIN)
    extra = (("bronze_candidates", ingest.EXTRACT_NEW_VIDEOS_SQL), ("loaded", bronze.LOAD_BRONZE_SQL),
             ("raw_updated", "SELECT * FROM raw_videos UNION ALL SELECT * FROM loaded"),
             ("fact_updated", "SELECT * FROM fact_mentions_updated"),
             ("mart_updated", "SELECT * FROM food_mart_updated"))
    return with_views(bronze.DAILY_SUMMARY_SQL, extra[:3] + updated + extra[3:])


ORACLE_SQL: dict[str, str] = {
    "parse_search_results": with_views(search_pages.PARSE_SEARCH_RESULTS_SQL),
    "quarantine_bad_responses": with_views(search_pages.QUARANTINE_BAD_RESPONSES_SQL),
    "match_keywords": with_views(ingest.MATCH_KEYWORDS_SQL),
    "whole_word_mentions": with_views(ingest.WHOLE_WORD_HITS_SQL),
    "high_watermark": with_views("SELECT * FROM high_watermark"),
    "extract_new_videos": with_views(ingest.EXTRACT_NEW_VIDEOS_SQL),
    "load_bronze": _load(ingest.EXTRACT_NEW_VIDEOS_SQL),
    "backfill_bronze": _load(ingest.EXTRACT_ALL_VIDEOS_SQL),
    "missed_by_watermark": with_views(ingest.MISSED_BY_WATERMARK_SQL),
    "search_phrase_yield": with_views(ingest.SEARCH_PHRASE_YIELD_SQL),
    "ledger_reconciliation": with_views(audits.LEDGER_RECONCILIATION_SQL),
    "dedupe_bronze": with_views(audits.DEDUPE_BRONZE_SQL),
    "keyword_provenance_audit": with_views(audits.KEYWORD_PROVENANCE_AUDIT_SQL),
    "document_term_mentions": with_views(documents.DOCUMENT_TERM_MENTIONS_SQL),
    "whole_word_document_mentions": with_views(documents.WHOLE_WORD_DOCUMENT_MENTIONS_SQL),
    "stage_videos": with_views("SELECT * FROM stage_videos"),
    "food_mentions": with_views("SELECT * FROM food_mentions"),
    "nutrients_by_name": with_views("SELECT * FROM nutrients_by_name"),
    "nutrient_name_conflicts": with_views(nutrients.NUTRIENT_NAME_CONFLICTS_SQL),
    "build_dim_foods": with_views("SELECT * FROM dim_foods"),
    "build_dim_channels": with_views("SELECT * FROM dim_channels"),
    "build_fact_mentions": with_views("SELECT * FROM fact_mentions"),
    "build_food_mart": with_views("SELECT * FROM food_mart"),
    "fact_time_slice": with_views(facts.FACT_TIME_SLICE_SQL),
    "top_foods": with_views(marts.TOP_FOODS_SQL),
    "ranked_report": with_views(marts.RANKED_REPORT_SQL),
    "dashboard_cube": with_views(cube.DASHBOARD_CUBE_SQL),
    "build_channel_history": with_views(history.CHANNEL_HISTORY_SQL),
    "vocabulary_gaps": with_views(gaps.VOCABULARY_GAPS_SQL),
    "keywords_inside_words": with_views(inner_words.KEYWORDS_INSIDE_WORDS_SQL),
    "linked_sites": with_views(links.LINKED_SITES_SQL),
    "food_nutrient_profiles": with_views(nutrients.FOOD_NUTRIENT_PROFILES_SQL),
    "macronutrient_mentions": with_views(reports.MACRONUTRIENT_MENTIONS_SQL),
    "top_actual_foods": with_views(reports.TOP_ACTUAL_FOODS_SQL),
    "overlooked_foods": with_views(reports.OVERLOOKED_FOODS_SQL),
    "protein_vs_carbs": with_views(reports.PROTEIN_VS_CARBS_SQL),
    "foods_without_nutrients": with_views(reports.FOODS_WITHOUT_NUTRIENTS_SQL),
    "top_channels": with_views(reports.TOP_CHANNELS_SQL),
    "yearly_food_trend": with_views(reports.YEARLY_FOOD_TREND_SQL),
    "new_channels_by_month": with_views(reports.NEW_CHANNELS_BY_MONTH_SQL),
    "fastest_growing_foods": with_views(reports.FASTEST_GROWING_FOODS_SQL,
                                        (("yearly_food_trend", reports.YEARLY_FOOD_TREND_SQL),)),
    "monthly_food_trend": with_views(reports.MONTHLY_FOOD_TREND_SQL),
    "foods_per_video_histogram": with_views(reports.FOODS_PER_VIDEO_HISTOGRAM_SQL),
    "food_cooccurrence": with_views(reports.FOOD_COOCCURRENCE_SQL),
    "category_share_by_year": with_views(reports.CATEGORY_SHARE_BY_YEAR_SQL),
    "food_rank_by_year": with_views(reports.FOOD_RANK_BY_YEAR_SQL),
    "channel_food_profile": with_views(reports.CHANNEL_FOOD_PROFILE_SQL),
    "top_foods_per_channel": with_views(reports.TOP_FOODS_PER_CHANNEL_SQL),
    "channel_activity": with_views(reports.CHANNEL_ACTIVITY_SQL),
    "channel_spelling_variants": with_views(reports.CHANNEL_SPELLING_VARIANTS_SQL),
    "publishing_by_weekday": with_views(reports.PUBLISHING_BY_WEEKDAY_SQL),
    "load_lag_by_month": with_views(reports.LOAD_LAG_BY_MONTH_SQL),
    "check_bronze_not_null": with_views(quality.CHECK_BRONZE_NOT_NULL_SQL),
    "check_source_uniques": with_views(quality.CHECK_SOURCE_UNIQUES_SQL),
    "check_mention_values": with_views(quality.CHECK_MENTION_VALUES_SQL),
    "check_star_integrity": with_views(quality.CHECK_STAR_INTEGRITY_SQL),
    "check_bronze_freshness": with_views(quality.CHECK_BRONZE_FRESHNESS_SQL),
    "daily_refresh": _daily_refresh(),
    "stream_food_reach": with_views(reach.FOOD_REACH_SQL),
    "stream_daily_mentions": with_views(reach.DAILY_MENTIONS_SQL),
}
