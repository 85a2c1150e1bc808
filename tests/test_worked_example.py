"""One small bronze table followed by hand through mentions, dimensions, fact, mart and reports."""

from __future__ import annotations

import pytest

from mentionlens.operators import marts, reports
from mentionlens.plans.star import build_star
from mentionlens.sources.calendar import date_dimension
from mentionlens.vocabulary import Vocabulary
from tests.builders import day, raw, ts, usda

# Made up for the test: (id, foods, channel, published). One row is stored twice, one names a food twice
# and by a synonym, one has no food, one no channel.
VIDEOS = [("p1", "rice,banana", "Pan Lab", "2022-02-01"), ("p1", "rice,banana", "Pan Lab", "2022-02-01"),
          ("p2", "Rice, ", " pan lab", "2024-03-05"), ("q1", "rice,rice,carbs", "Quiet Oven", "2024-03-06"),
          ("q2", "banana,egg", "Quiet Oven", "2024-03-07"), ("q3", "", "Quiet Oven", "2021-01-01"), ("n1", "egg", None, "2024-12-31")]
NUTRIENTS = [(9, "Banana ", 1.0, 20.0, 0.0, 80.0), (3, "banana", 10.0, 20.0, 0.0, 0.0), (4, "egg", 12.0, 1.0, 9.0, 150.0)]


@pytest.fixture(scope="module")
def star(spark):
    rows = [{"video_id": v, "title": v, "description": "", "channel_title": c, "published_at": ts(f"{d} 08:00:00"), "url": "u",
             "mentioned_foods": foods, "year": int(d[:4]), "loaded_at": ts(f"{d} 09:00:00")} for v, foods, c, d in VIDEOS]
    names = ("fdc_id", "food_name", "protein_g", "carbs_g", "fat_g", "calories")
    return build_star(raw(spark, rows), usda(spark, [dict(zip(names, n)) for n in NUTRIENTS]), date_dimension(spark),
                      Vocabulary.default(), "2026-08-02 02:00:00")


def test_mentions_count_each_food_of_a_video_once(star):
    found = sorted((r.video_id, r.food_name) for r in star.mentions.collect())
    assert found == [("n1", "egg"), ("p1", "banana"), ("p1", "rice"), ("p2", "rice"), ("q1", "carbohydrates"), ("q1", "rice"),
                     ("q2", "banana"), ("q2", "egg")]


def test_dimensions(star):
    foods = {r.food_name: (r.usda_fdc_id, r.protein_g, r.is_macronutrient) for r in star.foods.collect()}
    assert foods == {"rice": (None, 0.0, False), "banana": (3, 10.0, False), "egg": (4, 12.0, False), "carbohydrates": (None, 0.0, True)}
    channels = {r.channel_title_normalized: (r.total_videos, r.first_video_date) for r in star.channels.collect()}
    assert channels == {"pan lab": (2, day("2022-02-01")), "quiet oven": (3, day("2021-01-01"))}


def test_mart_ranks_ties_by_name(star):
    rows = {r.food_name: (r.video_mention_count, r.mention_rank) for r in star.mart.collect()}
    assert rows["rice"][0] == 3 and rows["banana"][0] == rows["carbohydrates"][0] + 1 == 2
    assert [r.food_name for r in marts.top_foods(star.mart, 2).collect()] == ["rice", "banana"]
    ranks = [r.mention_rank for r in marts.ranked_report(star.mart).collect()]
    assert ranks == sorted(ranks) and len(ranks) == 4


def test_reports(star):
    assert [r.food_name for r in reports.macronutrient_mentions(star.mart).collect()] == ["carbohydrates"]
    assert {r.food_name for r in reports.top_actual_foods(star.mart).collect()} == {"rice", "banana", "egg"}
    overlooked = [(r.food_name, r.protein_pct) for r in reports.overlooked_foods(star.mart).collect()]
    assert overlooked == [("egg", 32.0)]  # banana has no calories to divide by, rice no nutrients
    assert {r.food_name for r in reports.foods_without_nutrients(star.foods, star.mart).collect()} >= {"rice"}
