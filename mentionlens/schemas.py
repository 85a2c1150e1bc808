"""Declared schemas of the source tables and of the tables the jobs write.

Sources are read with these schemas, so a file whose types drift fails at
the scan instead of deep inside a job, and no footer inference is needed.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def _schema(columns: str) -> T.StructType:
    """A nullable StructType from 'name type, name type, ...' using the types above."""
    fields = []
    for column in columns.split(", "):
        name, type_name = column.split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "search_responses": _schema(
        "response_id bigint, query_pos int, search_phrase string, requested_at timestamp_ntz, "
        "published_after timestamp_ntz, http_status int, body string"),
    "raw_videos": _schema(
        "video_id string, title string, description string, channel_title string, published_at timestamp_ntz, "
        "url string, mentioned_foods string, year int, loaded_at timestamp_ntz"),
    "processed_videos": _schema("video_id string, processing_status string"),
    "usda_foods": _schema(
        "fdc_id bigint, food_name string, protein_g double, carbs_g double, fat_g double, calories double"),
    "calendar_days": _schema(
        "date_key int, full_date date, year int, quarter int, month int, day_of_month int, day_of_week int, "
        "is_weekend boolean"),
    "food_lexicon": _schema(
        "keyword string, match_order int, canonical_name string, is_macronutrient boolean, "
        "is_sports_nutrition boolean, is_whole_food boolean"),
    "documents": _schema("doc_id bigint, text string, lang string, source string, n_chars bigint"),
}

OUTPUT_SCHEMAS: dict[str, T.StructType] = {
    "stage_videos": _schema(
        "video_id string, title_clean string, description_clean string, channel_title_clean string, "
        "published_at timestamp_ntz, published_date date, year int, quarter int, month int, month_name string, "
        "day_of_week int, url string, extracted_foods array<string>, year_int int, loaded_at timestamp_ntz"),
    "food_mentions": _schema(
        "video_id string, food_name string, title_clean string, published_date date, year int, month int"),
    "dim_foods": _schema(
        "food_key bigint, food_name string, food_name_normalized string, is_macronutrient boolean, "
        "is_sports_nutrition boolean, is_whole_food boolean, usda_fdc_id bigint, protein_g double, carbs_g double, "
        "fat_g double, calories double"),
    "dim_channels": _schema(
        "channel_key bigint, channel_title string, channel_title_normalized string, first_video_date date, "
        "total_videos bigint, created_at timestamp_ntz, updated_at timestamp_ntz"),
    "fact_mentions": _schema(
        "mention_key string, video_id string, date_key int, food_key bigint, channel_key bigint, "
        "video_title string, published_at timestamp_ntz, mention_count int, created_at timestamp_ntz"),
    "food_mart": _schema(
        "food_key bigint, food_name string, food_name_normalized string, is_macronutrient boolean, "
        "is_sports_nutrition boolean, is_whole_food boolean, video_mention_count bigint, total_mentions bigint, "
        "first_mentioned date, last_mentioned date, days_active int, usda_protein_g double, usda_carbs_g double, "
        "usda_fat_g double, usda_calories double, mention_rank int, rank_within_category int"),
}
