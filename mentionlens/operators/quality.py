"""Data-quality rules over the star schema.

Each check returns the violating rows (no rows means pass).  ``quality_report``
runs a whole rule set and returns one row per rule.  Row-level rules of one
table (not-null, accepted values, expressions) share a single aggregation pass
of ``count_if``s; uniqueness and relationship rules are one grouped count or
anti join each.  Only the report's few rows reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.dates import hours_between


# -- single checks ------------------------------------------------------------------

def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values held by more than one row, with their counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def check_accepted_values(df: DataFrame, col: str, values: Column) -> DataFrame:
    """Non-NULL values outside ``values`` (an array Column, literal or scalar subquery)."""
    return df.where(F.col(col).isNotNull() & ~F.array_contains(values, F.col(col)))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull())
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def count_orphans(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """One row, ``failures``: child rows whose non-NULL key has no parent row.

    Child keys are counted first (map-side partial aggregation), so the anti
    join sees one row per distinct key even when one key holds most rows.
    """
    per_key = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))
    orphans = check_relationship(per_key, col, parent, field)
    return orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("failures"))


def check_expression(df: DataFrame, expr: Column) -> DataFrame:
    """Rows where ``expr`` is false; NULL passes."""
    return df.where(~expr)


def check_freshness(df: DataFrame, col: str, run_ts: str | datetime, max_hours: float = 48.0) -> DataFrame:
    """One row: newest value, its age in hours at run_ts, pass/fail (fail when there is none)."""
    newest = df.agg(F.max(col).alias("newest_loaded_at"))
    age = hours_between(F.col("newest_loaded_at"), F.lit(run_ts).cast("timestamp_ntz"))
    return newest.select(
        "newest_loaded_at", age.alias("age_hours"),
        F.when(age <= F.lit(float(max_hours)), F.lit("pass")).otherwise(F.lit("fail")).alias("status"))


# -- rule sets ----------------------------------------------------------------------

@dataclass(frozen=True)
class Rule:
    """One data rule. kind: not_null, unique, accepted_values, relationship, expression."""

    table: str
    column: str
    kind: str
    values: tuple | None = None          # accepted_values: literal values (or None for calendar years)
    parent: tuple[str, str] | None = None  # relationship: (parent table, parent column)
    expression: str | None = None        # expression: SQL boolean expression

    @property
    def name(self) -> str:
        if self.kind == "relationship":
            return f"relationship:{self.parent[0]}.{self.parent[1]}"
        if self.kind == "expression":
            return f"expression:{self.expression}"
        return self.kind


def _nn(table: str, *cols: str) -> list[Rule]:
    return [Rule(table, c, "not_null") for c in cols]


def _uq(table: str, *cols: str) -> list[Rule]:
    return [Rule(table, c, "unique") for c in cols]


STAR_RULES: tuple[Rule, ...] = tuple(
    _nn("raw_videos", "video_id", "published_at") + _uq("raw_videos", "video_id")
    + _nn("usda_foods", "fdc_id") + _uq("usda_foods", "fdc_id")
    + _nn("calendar_days", "date_key") + _uq("calendar_days", "date_key")
    + _nn("food_mentions", "video_id", "food_name", "title_clean", "published_date", "year", "month")
    + [Rule("food_mentions", "year", "accepted_values", None),
       Rule("food_mentions", "month", "accepted_values", tuple(range(1, 13)))]
    + _nn("dim_foods", "food_key", "food_name", "food_name_normalized", "is_macronutrient",
          "is_sports_nutrition", "is_whole_food", "protein_g", "carbs_g", "calories")
    + _uq("dim_foods", "food_key", "food_name_normalized")
    + [Rule("dim_foods", c, "accepted_values", (True, False))
       for c in ("is_macronutrient", "is_sports_nutrition", "is_whole_food")]
    + _nn("dim_channels", "channel_key", "channel_title", "channel_title_normalized",
          "first_video_date", "total_videos")
    + _uq("dim_channels", "channel_key", "channel_title_normalized")
    + _nn("fact_mentions", "mention_key", "video_id", "date_key", "food_key", "channel_key",
          "video_title", "published_at", "mention_count")
    + _uq("fact_mentions", "mention_key")
    + [Rule("fact_mentions", "date_key", "relationship", parent=("calendar_days", "date_key")),
       Rule("fact_mentions", "food_key", "relationship", parent=("dim_foods", "food_key")),
       Rule("fact_mentions", "channel_key", "relationship", parent=("dim_channels", "channel_key"))]
    + _nn("food_mart", "food_name", "video_mention_count", "total_mentions", "first_mentioned",
          "last_mentioned", "mention_rank")
    + _uq("food_mart", "food_name", "mention_rank")
    + [Rule("food_mart", "video_mention_count", "expression", expression="video_mention_count <= total_mentions"),
       Rule("food_mart", "first_mentioned", "expression", expression="first_mentioned <= last_mentioned")]
)
"""The 58 rules run after every build of the star schema."""


def calendar_year_values(calendar: DataFrame) -> Column:
    """The calendar's years as a scalar array Column (the accepted mention years)."""
    return calendar.agg(F.array_sort(F.collect_set(F.year("full_date")))).scalar()


def quality_report(tables: dict[str, DataFrame], rules: tuple[Rule, ...] = STAR_RULES) -> DataFrame:
    """Run ``rules`` over ``tables``: table_name, column_name, rule, failures, status.

    Failures count violating rows, except ``unique`` which counts repeated values.
    """
    years = calendar_year_values(tables["calendar_days"]) if "calendar_days" in tables else None
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        by_table.setdefault(rule.table, []).append(rule)
    for table, table_rules in by_table.items():
        df = tables[table]
        row_rules = [r for r in table_rules if r.kind in ("not_null", "accepted_values", "expression")]
        if row_rules:
            counts = []
            for i, r in enumerate(row_rules):
                if r.kind == "not_null":
                    bad = F.col(r.column).isNull()
                elif r.kind == "accepted_values":
                    allowed = years if r.values is None else F.array(*[F.lit(v) for v in r.values])
                    bad = F.col(r.column).isNotNull() & ~F.array_contains(allowed, F.col(r.column))
                else:
                    bad = ~F.expr(r.expression)
                counts.append(F.count_if(F.coalesce(bad, F.lit(False))).alias(f"r{i}"))
            wide = df.agg(*counts)
            stack = F.explode(F.array(*[
                F.struct(F.lit(r.column).alias("column_name"), F.lit(r.name).alias("rule"),
                         F.col(f"r{i}").alias("failures")) for i, r in enumerate(row_rules)]))
            parts.append(wide.select(stack.alias("x")).select(
                F.lit(table).alias("table_name"), "x.column_name", "x.rule", "x.failures"))
        for r in table_rules:
            if r.kind == "unique":
                failing = check_unique(df, r.column).agg(F.count(F.lit(1)).alias("failures"))
            elif r.kind == "relationship":
                parent_table, parent_col = r.parent
                failing = count_orphans(df, r.column, tables[parent_table], parent_col)
            else:
                continue
            parts.append(failing.select(F.lit(table).alias("table_name"), F.lit(r.column).alias("column_name"),
                                        F.lit(r.name).alias("rule"), "failures"))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.select("table_name", "column_name", "rule", F.col("failures").cast("long").alias("failures"),
                         F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"))


# -- focused checks ---------------------------------------------------------------

def check_bronze_not_null(raw_videos: DataFrame) -> DataFrame:
    """One row per bronze row and broken not-null rule (video_id, published_at)."""
    cols = ("video_id", "title", "loaded_at")
    ids = check_not_null(raw_videos, "video_id").select(*cols, F.lit("video_id").alias("failed_column"))
    times = check_not_null(raw_videos, "published_at").select(*cols, F.lit("published_at").alias("failed_column"))
    return ids.unionByName(times)


def check_source_uniques(raw_videos: DataFrame, usda_foods: DataFrame, calendar: DataFrame) -> DataFrame:
    """Repeated key values of the three source tables whose keys must be unique."""
    parts = []
    for name, df, col in (("raw_videos", raw_videos, "video_id"), ("usda_foods", usda_foods, "fdc_id"),
                          ("calendar_days", calendar, "date_key")):
        parts.append(check_unique(df.select(col), col).select(
            F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
            F.col(col).cast("string").alias("value"), "n_rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_mention_values(mentions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mentions whose year is outside the calendar or whose month is not 1..12."""
    years = calendar_year_values(calendar)
    year_bad = check_accepted_values(mentions, "year", years).select(
        "video_id", "food_name", F.lit("year_range").alias("rule"), F.col("year").alias("value"))
    month_bad = check_accepted_values(mentions, "month", F.array(*[F.lit(m) for m in range(1, 13)])).select(
        "video_id", "food_name", F.lit("month_range").alias("rule"), F.col("month").alias("value"))
    return year_bad.unionByName(month_bad)


def check_star_integrity(fact: DataFrame, foods: DataFrame, channels: DataFrame, calendar: DataFrame,
                         mart: DataFrame) -> DataFrame:
    """Relationship and mart ordering rules, one status row each."""
    def counted(name: str, bad: DataFrame) -> DataFrame:
        return bad.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("rule"), "failures")

    def orphans(name: str, col: str, parent: DataFrame) -> DataFrame:
        return count_orphans(fact, col, parent, col).select(F.lit(name).alias("rule"), "failures")

    parts = [
        orphans("fact_date_key_exists", "date_key", calendar),
        orphans("fact_food_key_exists", "food_key", foods),
        orphans("fact_channel_key_exists", "channel_key", channels),
        counted("mart_mentions_order", check_expression(mart, F.col("video_mention_count") <= F.col("total_mentions"))),
        counted("mart_dates_order", check_expression(mart, F.col("first_mentioned") <= F.col("last_mentioned"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule", "failures",
                      F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"))


# Reference SQL (DuckDB) for the focused checks.

CHECK_BRONZE_NOT_NULL_SQL = """
SELECT video_id, title, loaded_at, 'video_id' AS failed_column FROM raw_videos WHERE video_id IS NULL
UNION ALL
SELECT video_id, title, loaded_at, 'published_at' AS failed_column FROM raw_videos WHERE published_at IS NULL
"""

CHECK_SOURCE_UNIQUES_SQL = """
SELECT 'raw_videos' AS table_name, 'video_id' AS column_name, video_id AS value, count(*) AS n_rows
FROM raw_videos WHERE video_id IS NOT NULL GROUP BY video_id HAVING count(*) > 1
UNION ALL
SELECT 'usda_foods', 'fdc_id', CAST(fdc_id AS VARCHAR), count(*)
FROM usda_foods WHERE fdc_id IS NOT NULL GROUP BY fdc_id HAVING count(*) > 1
UNION ALL
SELECT 'calendar_days', 'date_key', CAST(date_key AS VARCHAR), count(*)
FROM calendar_days WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1
"""

CHECK_MENTION_VALUES_SQL = """
SELECT video_id, food_name, 'year_range' AS rule, year AS value FROM food_mentions
WHERE year IS NOT NULL AND year NOT IN (SELECT DISTINCT year(full_date) FROM calendar_days)
UNION ALL
SELECT video_id, food_name, 'month_range', month FROM food_mentions
WHERE month IS NOT NULL AND month NOT BETWEEN 1 AND 12
"""

CHECK_STAR_INTEGRITY_SQL = """
WITH r AS (
  SELECT 'fact_date_key_exists' AS rule, count(*) AS failures FROM fact_mentions
  WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM calendar_days WHERE date_key IS NOT NULL)
  UNION ALL
  SELECT 'fact_food_key_exists', count(*) FROM fact_mentions
  WHERE food_key IS NOT NULL AND food_key NOT IN (SELECT food_key FROM dim_foods WHERE food_key IS NOT NULL)
  UNION ALL
  SELECT 'fact_channel_key_exists', count(*) FROM fact_mentions
  WHERE channel_key IS NOT NULL AND channel_key NOT IN (SELECT channel_key FROM dim_channels WHERE channel_key IS NOT NULL)
  UNION ALL
  SELECT 'mart_mentions_order', count(*) FROM food_mart WHERE NOT (video_mention_count <= total_mentions)
  UNION ALL
  SELECT 'mart_dates_order', count(*) FROM food_mart WHERE NOT (first_mentioned <= last_mentioned))
SELECT rule, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM r
"""

CHECK_BRONZE_FRESHNESS_SQL = """
SELECT newest_loaded_at, age_hours, CASE WHEN age_hours <= 48 THEN 'pass' ELSE 'fail' END AS status
FROM (SELECT max(loaded_at) AS newest_loaded_at,
        (epoch_us(TIMESTAMP '2026-08-02 02:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 AS age_hours
      FROM raw_videos)
"""
