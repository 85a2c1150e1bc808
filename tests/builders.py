"""Small hand-built inputs for tests.  All names, titles and ids are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMA = ("video_id string, title string, description string, channel_title string, "
              "published_at timestamp_ntz, url string, mentioned_foods string, year int, loaded_at timestamp_ntz")
STAGE_SCHEMA = ("video_id string, title_clean string, description_clean string, channel_title_clean string, "
                "published_at timestamp_ntz, published_date date, year int, quarter int, month int, "
                "month_name string, day_of_week int, url string, extracted_foods array<string>, year_int int, "
                "loaded_at timestamp_ntz")
USDA_SCHEMA = "fdc_id bigint, food_name string, protein_g double, carbs_g double, fat_g double, calories double"
PAGES_SCHEMA = ("response_id bigint, query_pos int, search_phrase string, requested_at timestamp_ntz, "
                "published_after timestamp_ntz, http_status int, body string")
LEDGER_SCHEMA = "video_id string, processing_status string"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def frame(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    names = [part.strip().split(" ")[0] for part in _split_schema(schema)]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def _split_schema(schema: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in schema:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    return parts


def raw(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, RAW_SCHEMA, rows)


def stage(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, STAGE_SCHEMA, rows)


def usda(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, USDA_SCHEMA, rows)


def ledger(spark: SparkSession, ids: list[str]) -> DataFrame:
    return frame(spark, LEDGER_SCHEMA, [{"video_id": i, "processing_status": "SUCCESS"} for i in ids])


def page_body(items: list[dict]) -> str:
    """A search response body; each item dict gives id, title, description, channel, published."""
    out = []
    for it in items:
        snippet = {"publishedAt": it.get("published", "2026-08-01T10:00:00Z"), "title": it.get("title", "")}
        if "description" in it:
            snippet["description"] = it["description"]
        if "channel" in it:
            snippet["channelTitle"] = it["channel"]
        out.append({"kind": "search#result", "id": {"kind": "video", "videoId": it["id"]}, "snippet": snippet})
    return json.dumps({"kind": "search#listResponse", "items": out})


def pages(spark: SparkSession, rows: list[dict]) -> DataFrame:
    filled = []
    for i, r in enumerate(rows):
        filled.append({"response_id": r.get("response_id", i + 1), "query_pos": r.get("query_pos", 0),
                       "search_phrase": r.get("search_phrase", "made-up phrase"),
                       "requested_at": r.get("requested_at", ts("2026-08-02 02:00:00")),
                       "published_after": r.get("published_after", ts("2026-07-26 02:00:00")),
                       "http_status": r.get("http_status", 200), "body": r.get("body")})
    return frame(spark, PAGES_SCHEMA, filled)
