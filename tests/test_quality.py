"""The rule report on hand-built tables with one violation of each kind (rows made up for the test)."""

from __future__ import annotations

from mentionlens.operators.quality import STAR_RULES, quality_report
from mentionlens.sources.calendar import date_dimension
from tests.builders import day, frame, raw, ts, usda


def _tables(spark):
    mentions = frame(spark, "video_id string, food_name string, title_clean string, published_date date, year int, month int",
                     [{"video_id": "a", "food_name": "rice", "title_clean": "t", "published_date": day("2024-01-01"),
                       "year": 2024, "month": 1},
                      {"video_id": "b", "food_name": "rice", "title_clean": "t", "published_date": day("2030-01-01"),
                       "year": 2030, "month": 13},
                      {"video_id": "c", "food_name": None, "title_clean": "t", "published_date": day("2024-01-01"),
                       "year": None, "month": None}])
    foods = frame(spark, "food_key bigint, food_name string, food_name_normalized string, is_macronutrient boolean, "
                         "is_sports_nutrition boolean, is_whole_food boolean, usda_fdc_id bigint, protein_g double, "
                         "carbs_g double, fat_g double, calories double",
                  [{"food_key": 1, "food_name": "rice", "food_name_normalized": "rice", "is_macronutrient": False,
                    "is_sports_nutrition": False, "is_whole_food": True, "protein_g": 0.0, "carbs_g": 0.0, "calories": 0.0},
                   {"food_key": 1, "food_name": "Rice", "food_name_normalized": "rice", "is_macronutrient": False,
                    "is_sports_nutrition": False, "is_whole_food": None, "protein_g": 0.0, "carbs_g": 0.0,
                    "calories": 0.0}])
    channels = frame(spark, "channel_key bigint, channel_title string, channel_title_normalized string, "
                            "first_video_date date, total_videos bigint",
                     [{"channel_key": 5, "channel_title": "A", "channel_title_normalized": "a",
                       "first_video_date": day("2024-01-01"), "total_videos": 1}])
    fact = frame(spark, "mention_key string, video_id string, date_key int, food_key bigint, channel_key bigint, "
                        "video_title string, published_at timestamp_ntz, mention_count int",
                 [{"mention_key": "a_1", "video_id": "a", "date_key": 20240101, "food_key": 1, "channel_key": 5,
                   "video_title": "t", "published_at": ts("2024-01-01 10:00:00"), "mention_count": 1},
                  {"mention_key": "b_9", "video_id": "b", "date_key": 20301301, "food_key": 9, "channel_key": 5,
                   "video_title": "t", "published_at": ts("2024-01-01 10:00:00"), "mention_count": 1},
                  {"mention_key": "c_9", "video_id": "c", "date_key": None, "food_key": 9, "channel_key": None,
                   "video_title": "t", "published_at": ts("2024-01-01 10:00:00"), "mention_count": 1}])
    mart = frame(spark, "food_name string, video_mention_count bigint, total_mentions bigint, first_mentioned date, "
                        "last_mentioned date, mention_rank int",
                 [{"food_name": "rice", "video_mention_count": 3, "total_mentions": 2,
                   "first_mentioned": day("2024-02-01"), "last_mentioned": day("2024-01-01"), "mention_rank": 1},
                  {"food_name": "egg", "video_mention_count": 1, "total_mentions": None,
                   "first_mentioned": day("2024-01-01"), "last_mentioned": day("2024-01-01"), "mention_rank": 2}])
    bronze = raw(spark, [{"video_id": "a", "published_at": ts("2024-01-01 10:00:00")},
                         {"video_id": "a", "published_at": None}, {"video_id": None, "published_at": None}])
    return {"raw_videos": bronze, "usda_foods": usda(spark, [{"fdc_id": 1, "food_name": "x"}]),
            "calendar_days": date_dimension(spark), "food_mentions": mentions, "dim_foods": foods,
            "dim_channels": channels, "fact_mentions": fact, "food_mart": mart}


def test_each_rule_kind_counts_its_failures(spark):
    report = {(r.table_name, r.column_name, r.rule): (r.failures, r.status)
              for r in quality_report(_tables(spark)).collect()}
    assert len(report) == len(STAR_RULES) == 58
    failing = {k: v[0] for k, v in report.items() if v[1] == "fail"}
    assert failing == {
        ("raw_videos", "video_id", "not_null"): 1,
        ("raw_videos", "published_at", "not_null"): 2,
        ("raw_videos", "video_id", "unique"): 1,
        ("food_mentions", "food_name", "not_null"): 1,
        ("food_mentions", "year", "not_null"): 1,
        ("food_mentions", "month", "not_null"): 1,
        ("food_mentions", "year", "accepted_values"): 1,
        ("food_mentions", "month", "accepted_values"): 1,
        ("dim_foods", "is_whole_food", "not_null"): 1,
        ("dim_foods", "food_key", "unique"): 1,
        ("dim_foods", "food_name_normalized", "unique"): 1,
        ("fact_mentions", "date_key", "not_null"): 1,
        ("fact_mentions", "channel_key", "not_null"): 1,
        ("fact_mentions", "date_key", "relationship:calendar_days.date_key"): 1,
        ("fact_mentions", "food_key", "relationship:dim_foods.food_key"): 2,
        ("food_mart", "total_mentions", "not_null"): 1,
        ("food_mart", "video_mention_count", "expression:video_mention_count <= total_mentions"): 1,
        ("food_mart", "first_mentioned", "expression:first_mentioned <= last_mentioned"): 1,
    }
