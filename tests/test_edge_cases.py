"""Edge cases of matching, staging, dimensions, ranking and parsing, on hand-built rows."""

from __future__ import annotations


from mentionlens.sources.search_pages import classify_pages
from mentionlens.operators.dimensions import build_dim_channels, build_dim_foods
from mentionlens.operators.documents import document_term_mentions
from mentionlens.operators.ingest import extract_new_videos, high_watermark, match_keywords
from mentionlens.operators.marts import rank_foods, ranked_report
from mentionlens.operators.nutrients import nutrients_by_name
from mentionlens.operators.quality import check_mention_values
from mentionlens.operators.staging import food_mentions, stage_videos
from mentionlens.sources.calendar import date_dimension
from mentionlens.sources.search_pages import parse_search_results, quarantine_bad_responses
from mentionlens.vocabulary import Vocabulary
from tests.builders import day, frame, page_body, pages, raw, stage, ts, usda

VOCAB = Vocabulary.default()
RUN = "2026-08-02 02:00:00"


def _tags(spark, title, description="", whole_word=False):
    p = pages(spark, [{"body": page_body([{"id": "vidA", "title": title, "description": description}])}])
    rows = match_keywords(p, VOCAB, whole_word=whole_word).collect()
    return rows[0].mentioned_foods if rows else None


def test_substring_matching_counts_overlaps(spark):
    assert _tags(spark, "Bagel") == "gel,bagel"
    assert _tags(spark, "Protein", "bar") == "protein,bar,protein bar"
    assert _tags(spark, "fatigue and barefoot price") == "fat,rice,bar"


def test_whole_word_matching(spark):
    assert _tags(spark, "Bagel", whole_word=True) == "bagel"
    assert _tags(spark, "fatigue barefoot", whole_word=True) is None
    assert _tags(spark, "more carbs", whole_word=True) == "carbs"
    assert _tags(spark, "Protein", "bar", whole_word=True) == "protein,bar,protein bar"


def test_case_of_text_does_not_matter(spark):
    assert _tags(spark, "BANANA OATMEAL") == _tags(spark, "banana oatmeal") == "banana,oatmeal"


def test_synonyms_merge_to_one_mention(spark):
    s = stage(spark, [{"video_id": "v1", "title_clean": "t", "published_date": day("2024-01-01"),
                       "extracted_foods": ["carb", "carbs", " CARBOHYDRATE", "gels", "bars"]}])
    got = sorted(r.food_name for r in food_mentions(s, VOCAB).collect())
    assert got == ["carbohydrates", "energy gel", "protein bar"]


def test_mention_values_come_from_latest_row(spark):
    s = stage(spark, [
        {"video_id": "v1", "title_clean": "old", "published_date": day("2024-01-01"), "year": 2024, "month": 1,
         "extracted_foods": ["rice"]},
        {"video_id": "v1", "title_clean": "b-new", "published_date": day("2024-02-01"), "year": 2024, "month": 2,
         "extracted_foods": ["rice"]},
        {"video_id": "v1", "title_clean": "a-new", "published_date": day("2024-02-01"), "year": 2024, "month": 2,
         "extracted_foods": ["RICE "]}])
    rows = food_mentions(s, VOCAB).collect()
    assert [(r.food_name, r.title_clean, r.month) for r in rows] == [("rice", "a-new", 2)]


def test_case_variants_are_one_channel(spark):
    s = stage(spark, [{"video_id": "v1", "channel_title_clean": "Fuel", "published_date": day("2024-01-01")},
                      {"video_id": "v2", "channel_title_clean": "FUEL", "published_date": day("2024-02-01")},
                      {"video_id": "v3", "channel_title_clean": None, "published_date": day("2024-02-01")}])
    rows = build_dim_channels(s, RUN).collect()
    assert [(r.channel_title, r.channel_title_normalized, r.total_videos) for r in rows] == [("FUEL", "fuel", 2)]


def test_repeated_nutrient_names_keep_lowest_id(spark):
    n = usda(spark, [{"fdc_id": 2, "food_name": "Egg", "calories": 150.0},
                     {"fdc_id": 1, "food_name": " egg", "calories": 140.0}])
    assert [(r.name_normalized, r.fdc_id) for r in nutrients_by_name(n).collect()] == [("egg", 1)]
    mentions = frame(spark, "video_id string, food_name string", [{"video_id": "v", "food_name": "egg"}])
    dim = build_dim_foods(mentions, n, VOCAB).collect()
    assert [(r.food_name, r.usda_fdc_id, r.calories) for r in dim] == [("egg", 1, 140.0)]


def test_new_food_sorting_first_gets_the_largest_key(spark):
    stored = frame(spark, "food_key bigint, food_name string, food_name_normalized string",
                   [{"food_key": 1, "food_name": "rice", "food_name_normalized": "rice"},
                    {"food_key": 2, "food_name": "salmon", "food_name_normalized": "salmon"}])
    mentions = frame(spark, "video_id string, food_name string",
                     [{"video_id": "v", "food_name": "avocado"}, {"video_id": "w", "food_name": "rice"}])
    added = build_dim_foods(mentions, usda(spark, []), VOCAB, existing=stored).collect()
    assert [(r.food_name, r.food_key) for r in added] == [("avocado", 3)]


def test_dates_outside_the_calendar_fail_the_year_rule(spark):
    mentions = frame(spark, "video_id string, food_name string, year int, month int",
                     [{"video_id": "v", "food_name": "rice", "year": 2027, "month": 1},
                      {"video_id": "w", "food_name": "rice", "year": None, "month": 13}])
    got = {(r.video_id, r.rule, r.value) for r in check_mention_values(mentions, date_dimension(spark)).collect()}
    assert got == {("v", "year_range", 2027), ("w", "month_range", 13)}


def test_equal_counts_rank_consecutively_by_name(spark):
    metrics = frame(spark, "food_name string, video_mention_count bigint, is_macronutrient boolean",
                    [{"food_name": "rice", "video_mention_count": 5, "is_macronutrient": False},
                     {"food_name": "bagel", "video_mention_count": 5, "is_macronutrient": False},
                     {"food_name": "protein", "video_mention_count": 9, "is_macronutrient": True}])
    got = {r.food_name: (r.mention_rank, r.rank_within_category) for r in rank_foods(metrics).collect()}
    assert got == {"protein": (1, 1), "bagel": (2, 1), "rice": (3, 2)}


def test_malformed_pages_are_quarantined_and_good_ones_load(spark):
    good = page_body([{"id": "vid1", "title": "banana bread"}])
    p = pages(spark, [{"response_id": 1, "body": good},
                      {"response_id": 2, "body": good[:40]},
                      {"response_id": 3, "body": None},
                      {"response_id": 4, "http_status": 503, "body": '{"error": {"code": 503}}'},
                      {"response_id": 5, "body": '{"kind": "x"}'},
                      {"response_id": 6, "body": '{"items": []}'},
                      {"response_id": 1, "body": good}])
    reasons = {r.response_id: r.reason for r in quarantine_bad_responses(p).collect()}
    assert reasons == {2: "unparseable", 3: "null_body", 4: "bad_status", 5: "no_items"}
    hits = parse_search_results(p).collect()
    assert [(h.response_id, h.item_pos, h.video_id, h.description) for h in hits] == [(1, 0, "vid1", "")]


def test_calendar_parts_and_stored_year(spark):
    r = raw(spark, [{"video_id": "v", "title": "  Sunday run ", "published_at": ts("2024-01-14 08:00:00"),
                     "mentioned_foods": "a,", "year": 1999}])
    row = stage_videos(r).collect()[0]
    assert (row.title_clean, row.day_of_week, row.month_name, row.year, row.year_int, row.quarter) == \
        ("Sunday run", 0, "Jan", 2024, 1999, 1)
    assert row.extracted_foods == ["a", ""]


def test_keyword_beyond_title_limit_is_tagged_then_cut(spark):
    title = "x" * 520 + " banana"
    p = pages(spark, [{"body": page_body([{"id": "vidL", "title": title, "published": "2026-08-01T10:00:00Z"}])}])
    row = extract_new_videos(p, VOCAB).collect()[0]
    assert row.mentioned_foods == "banana" and len(row.title) == 500 and "banana" not in row.title


def test_first_hit_wins_and_unreadable_times_drop(spark):
    p = pages(spark, [
        {"response_id": 7, "query_pos": 3, "body": page_body([{"id": "v1", "title": "rice A"}])},
        {"response_id": 8, "query_pos": 1, "body": page_body([{"id": "v1", "title": "rice B"},
                                                               {"id": "v2", "title": "rice C", "published": "soon"}])}])
    rows = extract_new_videos(p, VOCAB).collect()
    assert [(r.video_id, r.title, r.url, r.year) for r in rows] == [("v1", "rice B", "https://youtube.com/watch?v=v1", 2026)]


def test_empty_bronze_cursor_looks_back_seven_days(spark):
    row = high_watermark(raw(spark, []), RUN).collect()[0]
    assert row.watermark == ts("2026-07-26 02:00:00") and row.published_after == "2026-07-26T02:00:00Z"


def test_document_tags_count_keywords_per_food(spark):
    docs = frame(spark, "doc_id bigint, text string",
                 [{"doc_id": 1, "text": "Carbs and CARB loading with a protein BAR"}, {"doc_id": 2, "text": None},
                  {"doc_id": 3, "text": "nothing here"}])
    got = {(r.doc_id, r.food_name, r.n_keywords) for r in document_term_mentions(docs, VOCAB).collect()}
    assert got == {(1, "carbohydrates", 2), (1, "protein", 1), (1, "protein bar", 2)}


def test_relationship_failures_count_rows_not_keys(spark):
    from mentionlens.operators.quality import count_orphans
    fact = frame(spark, "food_key bigint", [{"food_key": 9}, {"food_key": 9}, {"food_key": 1}, {"food_key": None}])
    foods = frame(spark, "food_key bigint", [{"food_key": 1}])
    assert count_orphans(fact, "food_key", foods, "food_key").collect()[0].failures == 2
    assert count_orphans(fact.where("food_key = 1"), "food_key", foods, "food_key").collect()[0].failures == 0


def test_only_string_video_ids_count(spark):
    # Made-up page bodies: a numeric id, a null id, a missing id and a good one.
    body = ('{"items":[{"id":{"videoId":123},"snippet":{"title":"rice"}},{"id":{"videoId":null}},'
            '{"id":{}},{"id":{"videoId":"ok1"},"snippet":{"title":"rice","description":null}}]}')
    hits = parse_search_results(pages(spark, [{"body": body}])).collect()
    assert [(h.item_pos, h.video_id, h.description) for h in hits] == [(3, "ok1", "")]


def test_only_a_single_json_object_is_a_usable_page(spark):
    # Bodies made up for the test: what follows the first value must not be ignored.
    bodies = {'{"items":[]}': None, ' {"items":[]}\n': None, '{"items":[]} trailing': "unparseable",
              '{"items":[]}{"items":[]}': "unparseable", '{"items":[]},{"items":[]}': "unparseable",
              '{"items":[]}] x': "unparseable", "{'items':[]}": "unparseable", "[]": "unparseable", "": "unparseable",
              "null": "unparseable", "{}": "no_items", '{"items":5}': "no_items"}
    rows = [(i, 0, 200, body) for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "response_id long, query_pos int, http_status int, body string")
    found = {r.body: r.reason for r in classify_pages(pages).collect()}
    assert found == bodies


def test_ranked_report_lists_every_food_in_rank_order(spark):
    mart = spark.createDataFrame([("egg", 3), ("rice", 1), ("milk", 2)], "food_name string, mention_rank int")
    assert [r.food_name for r in ranked_report(mart).collect()] == ["rice", "milk", "egg"]


def test_pages_with_values_that_json_lacks_are_unparseable(spark):
    bodies = ['{"items": [], "score": NaN}', '{"items": [], "score": +INF}', '{"items": [], "score": 1.5}']
    found = quarantine_bad_responses(pages(spark, [{"body": body} for body in bodies])).collect()
    assert sorted((row.response_id, row.reason) for row in found) == [(1, "unparseable"), (2, "unparseable")]


def test_a_numeric_title_is_text_whatever_else_the_page_holds(spark):
    item = '{"id": {"videoId": "v"}, "snippet": {"title": 5, "channelTitle": null}}'
    rows = parse_search_results(pages(spark, [{"body": f'{{"items": [{item}]}}'}, {"body": f'{{"items": [{item}, 7]}}'}])).collect()
    assert [(row.title, row.channel_title) for row in rows] == [("5", None)] * 2
