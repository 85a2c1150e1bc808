"""Words that the vocabulary may lack: common in videos without a keyword, rare in tagged ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.text import search_text, with_keyword_hits
from mentionlens.session import scratch_root
from mentionlens.sources.search_pages import page_hits
from mentionlens.vocabulary import Vocabulary


def vocabulary_gaps(pages: DataFrame, vocab: Vocabulary) -> DataFrame:
    """One row per word of untagged videos: how many untagged and tagged videos have it, and the ratio of their shares.

    Words are runs of letters in the lower-cased titles and descriptions of all hits of a video; a video is tagged if
    any of its hits is. ``lift`` is NULL for words that no tagged video has. Each task adds up its videos per word
    before words are shuffled, so frequent ones cost no more than rare ones.
    """
    text = search_text(F.col("title"), F.col("description"))
    hits = with_keyword_hits(page_hits(pages), text, "keywords", vocab.keywords)
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0)))
    videos = hits.select("video_id", (F.size("keywords") > 0).alias("tagged"), words.alias("words")).groupBy("video_id").agg(
        F.max("tagged").alias("tagged"), F.flatten(F.collect_set("words")).alias("words"))
    # The empty word stands for all videos, with or without words.
    each = videos.select("tagged", F.explode(F.array_distinct(F.array_append("words", F.lit("")))).alias("word"))
    scratch_root(pages.sparkSession)
    counts = each.groupBy("word").agg(F.count_if(~F.col("tagged")).alias("untagged_videos"),
                                      F.count_if("tagged").alias("tagged_videos")).checkpoint()
    everything = counts.where("word = ''").select(F.col("untagged_videos").alias("untagged"), F.col("tagged_videos").alias("tagged"))
    found = counts.where("word <> '' and untagged_videos > 0").crossJoin(F.broadcast(everything))
    lift = F.try_divide(F.col("untagged_videos") / F.col("untagged"), F.try_divide("tagged_videos", "tagged"))
    return found.select("word", "untagged_videos", "tagged_videos", lift.alias("lift"))


# Reference SQL (DuckDB) over ``search_hits`` and ``tagged_hits``.  DuckDB lower-cases the dotted capital I to a plain i;
# Unicode adds a dot above, which is no letter.

VOCABULARY_GAPS_SQL = """
WITH v AS (SELECT video_id, video_id IN (SELECT video_id FROM tagged_hits) AS tagged FROM search_hits GROUP BY ALL),
w AS (
  SELECT DISTINCT video_id, word FROM (
    SELECT video_id, unnest(regexp_extract_all(lower(replace(coalesce(title, '') || ' ' || description, 'İ', 'i' || chr(775))), '\\p{L}+')) AS word
    FROM search_hits))
SELECT word, count(*) FILTER (NOT tagged) AS untagged_videos, count(*) FILTER (tagged) AS tagged_videos,
  (count(*) FILTER (NOT tagged) / (SELECT count(*) FROM v WHERE NOT tagged))
    / nullif(count(*) FILTER (tagged) / (SELECT count(*) FROM v WHERE tagged), 0) AS lift
FROM w JOIN v USING (video_id) GROUP BY word HAVING count(*) FILTER (NOT tagged) > 0
"""
