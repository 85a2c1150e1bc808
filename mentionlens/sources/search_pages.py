"""Landed search result pages: validation and flattening.

Each landed page is one row whose ``body`` is the JSON text of a search
response.  The JSON reader ignores what follows the first value, so a body is
read as the only element of a list inside a wrapper whose end must be reached:
trailing text and joined objects then make it unparseable.  It is parsed once with a narrow schema (only the fields the
loads use, so the JSON reader skips the rest).  Bodies that narrow parse marks
as corrupt are re-read as VARIANT to tell a broken document from a valid object
whose items do not fit the schema; that slower path only runs for those rows.

No filter is placed directly over the parsed columns: the optimizer would push
it below the projection and inline the parse into the condition, parsing each
body several times.  Unusable pages carry NULL items, so exploding them yields
nothing (an outer explode, so Spark infers no non-empty filter ahead of it),
and the quarantine list filters after the per-page de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SNIPPET_FIELDS = ("publishedAt", "title", "description", "channelTitle")

ITEM_SCHEMA = T.StructType([
    # The id is read as VARIANT so only a JSON string counts as a video id (a number would be coerced to text).
    T.StructField("id", T.StructType([T.StructField("videoId", T.VariantType())])),
    T.StructField("snippet", T.StructType([T.StructField(n, T.StringType()) for n in _SNIPPET_FIELDS])),
])
PAGE_SCHEMA = T.StructType([
    T.StructField("bodies", T.ArrayType(T.StructType([T.StructField("items", T.ArrayType(ITEM_SCHEMA))]))),
    T.StructField("end", T.BooleanType()),
    T.StructField("_corrupt", T.StringType()),
])

HIT_COLUMNS = ("response_id", "query_pos", "requested_at", "item_pos", "video_id", "title",
               "description", "channel_title", "published_text")


def _string_id(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _item_from_struct(e: Column) -> Column:
    return F.struct(
        _string_id(e["id"]["videoId"]).alias("video_id"),
        e["snippet"]["title"].alias("title"),
        e["snippet"]["description"].alias("description"),
        e["snippet"]["channelTitle"].alias("channel_title"),
        e["snippet"]["publishedAt"].alias("published_text"),
    )


def _item_from_variant(e: Column) -> Column:
    def text(path: str) -> Column:
        # Numbers and other values in these fields are taken as their JSON text, as the narrow schema does.
        return F.try_variant_get(e, path, "string")

    return F.struct(
        _string_id(F.try_variant_get(e, "$.id.videoId", "variant")).alias("video_id"),
        text("$.snippet.title").alias("title"),
        text("$.snippet.description").alias("description"),
        text("$.snippet.channelTitle").alias("channel_title"),
        text("$.snippet.publishedAt").alias("published_text"),
    )


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL for a usable page) and ``items`` (normalised item structs).

    Reasons, first that applies: bad_status, null_body, unparseable (not a
    JSON object), no_items (no items array).  An empty items array is usable.
    """
    wrapped = F.concat(F.lit('{"bodies":['), F.col("body"), F.lit('],"end":true}'))
    parsed = F.from_json(wrapped, PAGE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
                                                "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    staged = pages.withColumn("_page", parsed)
    corrupt = F.col("_page._corrupt").isNotNull()
    variant = F.when(corrupt, F.try_parse_json(wrapped))
    staged = staged.withColumn("_variant", variant)
    one_object = F.when(
        corrupt,
        F.try_variant_get("_variant", "$.end", "boolean")
        & (F.size(F.try_variant_get("_variant", "$.bodies", "array<variant>")) == 1)
        & F.try_variant_get("_variant", "$.bodies[0]", "map<string,variant>").isNotNull(),
    ).otherwise(F.col("_page.end") & (F.size("_page.bodies") == 1) & F.get("_page.bodies", F.lit(0)).isNotNull())
    is_object = F.coalesce(one_object, F.lit(False))
    variant_items = F.try_variant_get(F.col("_variant"), "$.bodies[0].items", "array<variant>")
    items = F.when(corrupt, F.transform(variant_items, _item_from_variant)).otherwise(
        F.transform(F.get("_page.bodies", F.lit(0))["items"], _item_from_struct))
    reason = (F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), F.lit("bad_status"))
              .when(F.col("body").isNull(), F.lit("null_body"))
              .when(~is_object, F.lit("unparseable"))
              .when(items.isNull(), F.lit("no_items")))
    return (staged.withColumn("reason", reason)
            .withColumn("items", F.when(F.col("reason").isNull(), items))
            .drop("_page", "_variant"))


def quarantine_bad_responses(pages: DataFrame) -> DataFrame:
    """One row per distinct unusable page: response_id, query_pos, requested_at, http_status, reason."""
    classified = classify_pages(pages.select("response_id", "query_pos", "requested_at", "http_status", "body"))
    per_page = (classified.select("response_id", "query_pos", "requested_at", "http_status", "reason")
                .dropDuplicates(["response_id"]))
    return per_page.where(F.col("reason").isNotNull())


def page_hits(pages: DataFrame) -> DataFrame:
    """One row per item with a string videoId of every usable page, copies NOT removed.

    Columns: response_id, query_pos, requested_at, item_pos, video_id, title,
    description ('' when absent), channel_title, published_text.  Use this when a
    later step is insensitive to repeated pages (first-hit selection, distinct counts).
    """
    classified = classify_pages(pages.select("response_id", "query_pos", "requested_at", "http_status", "body"))
    exploded = classified.select("response_id", "query_pos", "requested_at",
                                 F.posexplode_outer("items").alias("item_pos", "item"))
    return (exploded.where(F.col("item.video_id").isNotNull())
            .select("response_id", "query_pos", "requested_at",
                    F.col("item_pos").cast("int").alias("item_pos"),
                    F.col("item.video_id").alias("video_id"),
                    F.col("item.title").alias("title"),
                    F.coalesce(F.col("item.description"), F.lit("")).alias("description"),
                    F.col("item.channel_title").alias("channel_title"),
                    F.col("item.published_text").alias("published_text")))


def parse_search_results(pages: DataFrame) -> DataFrame:
    """Flatten usable pages to one row per returned video item, copies of a page counted once.

    Key: (response_id, item_pos).  Text is kept exactly as landed.
    """
    return page_hits(pages).dropDuplicates(["response_id", "item_pos"])


# Reference SQL (DuckDB) for the page steps, over a ``search_responses`` relation.

LANDED_PAGES_SQL = """
SELECT DISTINCT ON (response_id) * FROM search_responses
"""

PAGE_REASONS_SQL = """
SELECT response_id, query_pos, requested_at, http_status,
  CASE WHEN http_status IS DISTINCT FROM 200 THEN 'bad_status'
       WHEN body IS NULL THEN 'null_body'
       WHEN NOT json_valid(body) THEN 'unparseable'
       WHEN json_type(body) <> 'OBJECT' THEN 'unparseable'
       WHEN coalesce(json_type(body, '$.items'), '') <> 'ARRAY' THEN 'no_items'
  END AS reason,
  body
FROM landed_pages
"""

QUARANTINE_BAD_RESPONSES_SQL = """
SELECT response_id, query_pos, requested_at, http_status, reason FROM page_reasons WHERE reason IS NOT NULL
"""

SEARCH_HITS_SQL = """
SELECT response_id, query_pos, requested_at, CAST(item_pos AS INTEGER) AS item_pos,
  item ->> '$.id.videoId' AS video_id,
  item ->> '$.snippet.title' AS title,
  coalesce(item ->> '$.snippet.description', '') AS description,
  item ->> '$.snippet.channelTitle' AS channel_title,
  item ->> '$.snippet.publishedAt' AS published_text
FROM (
  SELECT response_id, query_pos, requested_at,
    unnest(json_extract(body, '$.items[*]')) AS item,
    unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS item_pos
  FROM page_reasons WHERE reason IS NULL
)
WHERE json_type(item, '$.id.videoId') = 'VARCHAR'
"""

PARSE_SEARCH_RESULTS_SQL = "SELECT * FROM search_hits"
