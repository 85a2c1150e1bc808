"""Subtotals, histories and word reports on rows worked out by hand.  All rows are made up for the tests."""

from __future__ import annotations

import pytest

from mentionlens.operators.cube import dashboard_cube
from mentionlens.operators.gaps import vocabulary_gaps
from mentionlens.operators.history import channel_history
from mentionlens.operators.inner_words import keywords_inside_words
from mentionlens.operators.links import linked_sites
from mentionlens.operators.nutrients import food_nutrient_profiles
from mentionlens.operators.staging import food_mentions, stage_videos
from mentionlens.vocabulary import Vocabulary
from tests.builders import day, page_body, pages, raw, ts, usda

VOCAB = Vocabulary.default()


def test_a_video_with_two_foods_counts_once_in_subtotals(spark):
    rows = [("a", "egg", "lab", 2024), ("a", "rice", "lab", 2025), ("b", "egg", "lab", 2024), ("b", "rice", "lab", 2024), ("c", "egg", "", 2024)]
    dated = spark.createDataFrame(rows, "video_id string, food_name string, channel_title_normalized string, year int")
    found = {tuple(row)[:3]: tuple(row)[3:] for row in dashboard_cube(dated).collect()}
    assert found == {
        (2024, "egg", "lab"): (2, 1), (2024, "rice", "lab"): (1, 1), (2025, "rice", "lab"): (1, 1), (2024, "egg", ""): (1, 1),
        (None, "egg", "lab"): (2, 1), (None, "rice", "lab"): (2, 1), (None, "egg", ""): (1, 1),
        (2024, None, "lab"): (2, 1), (2025, None, "lab"): (1, 1), (2024, None, ""): (1, 1), (None, None, "lab"): (2, 1), (None, None, ""): (1, 1),
        (2024, "egg", None): (3, 2), (2024, "rice", None): (1, 1), (2025, "rice", None): (1, 1), (None, "egg", None): (3, 2),
        (None, "rice", None): (2, 1), (2024, None, None): (3, 2), (2025, None, None): (1, 1), (None, None, None): (3, 2)}
    assert dashboard_cube(dated.where("false")).count() == 0


def test_channel_versions_start_when_something_changes(spark):
    def video(video_id, channel, published, loaded):
        return {"video_id": video_id, "title": "t", "description": "", "channel_title": channel, "published_at": ts(f"{published} 08:00:00"),
                "loaded_at": loaded and ts(f"{loaded} 02:00:00")}

    rows = [video("a", "Pan Lab", "2024-01-02", None), video("b", "pan lab ", "2024-01-05", "2024-02-01"),
            video("b", "pan lab ", "2024-01-05", "2024-02-02"),   # a repeat starts no version
            video("c", "Pan Lab", "2023-12-31", "2024-02-03"),    # loaded late, published first
            video("d", "PAN LAB", "2024-02-03", "2024-02-03"), video("e", None, "2024-02-03", "2024-02-03")]
    found = sorted(map(tuple, channel_history(stage_videos(raw(spark, rows))).collect()), key=lambda row: row[1])
    assert found == [("pan lab", 1, "Pan Lab", day("2024-01-02"), 1, None, day("2024-02-01"), False),
                     ("pan lab", 2, "Pan Lab", day("2024-01-02"), 2, day("2024-02-01"), day("2024-02-03"), False),
                     ("pan lab", 3, "PAN LAB", day("2023-12-31"), 4, day("2024-02-03"), None, True)]


def test_words_of_untagged_videos(spark):
    body = page_body([{"id": "a", "title": "Tofu, tofu!", "description": "x2y"}, {"id": "b", "title": "TOFU and egg", "description": ""},
                      {"id": "c", "title": "123", "description": ""}, {"id": "d", "title": "and", "description": ""},
                      {"id": "d", "title": "milk", "description": ""}])
    found = {row.word: tuple(row)[1:] for row in vocabulary_gaps(pages(spark, [{"body": body}] * 2), VOCAB).collect()}
    assert found == {"tofu": (1, 1, pytest.approx(1.0)), "x": (1, 0, None), "y": (1, 0, None)}


def test_records_belong_to_the_food_named_first(spark):
    names = {"FARM EGG, LOW FAT": 10.0, "Egg white": None, "Protein bar, plain": 20.0, "Eggplant": 5.0, "Bars, oat": 0.0, "low-fat milk": 1.0}
    rows = [{"fdc_id": i, "food_name": name, "protein_g": protein} for i, (name, protein) in enumerate(names.items())]
    found = {row.food_name: (row.n_records, row.protein_g, row.fat_g) for row in food_nutrient_profiles(usda(spark, rows), VOCAB).collect()}
    assert found == {"egg": (2, 10.0, None), "protein bar": (2, 10.0, None), "fat": (1, 1.0, None)}


def test_words_that_hold_a_keyword_by_accident(spark):
    def video(video_id, title, description=""):
        return {"video_id": video_id, "title": title, "description": description}

    rows = [video("a", "Fatigue!", "FATIGUE and a fat-free day"), video("b", "fatigue"), video("b", "Fatigue"), video("c", "fatigue"),
            video("c", "Low fat"), video("d", "Bagels, protein bars"), video("e", "x fat2fat \U0001d400fat \U0001f600fatty", "é"), video("f", None, "")]
    found = {tuple(row) for row in keywords_inside_words(raw(spark, rows), VOCAB).collect()}
    assert found == {("fat", "fatigue", "fat", 3, 1), ("fat", "fat2fat", "fat", 1, 1), ("fat", "fatty", "fat", 1, 1), ("fat", "\U0001d400fat", "fat", 1, 1),
                     ("gel", "bagels", "energy gel", 1, 1), ("bagel", "bagels", "bagel", 1, 1), ("protein bar", "protein bars", "protein bar", 1, 0)}


def test_sites_count_videos_and_channels_once(spark):
    def video(video_id, channel, description, foods="egg"):
        return {"video_id": video_id, "title": "t", "channel_title": channel, "description": description, "mentioned_foods": foods,
                "published_at": ts("2024-01-02 08:00:00")}

    rows = [video("a", "Lab", "HTTPS://Shop.example./x http://shop.example:80 http://", "egg,rice"), video("a", "lab ", "no link"),
            video("a", "Pan", "http://shop.example"), video("b", None, "(http://http://b-1.example)"), video("c", "Lab", "https://shop.example...")]
    stage = stage_videos(raw(spark, rows + rows))
    found = {tuple(row) for row in linked_sites(stage, food_mentions(stage, VOCAB)).collect()}
    assert found == {("shop.example", "egg", 2, 2, 2 / 3), ("shop.example", "rice", 1, 2, 1.0), ("http", "egg", 1, 0, 1 / 3),
                     ("b-1.example", "egg", 1, 0, 1 / 3)}
