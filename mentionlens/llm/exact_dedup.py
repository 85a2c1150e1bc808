"""Exact de-duplication by splitting texts on successive bytes, most significant first.

All texts start in one group. Each step reads the next bytes of every text still undecided and splits
its group by them. A text that is alone in its group is unique; a group whose texts have all ended holds
equal texts. Everything else goes on to the next bytes. Comparing the bytes themselves decides equality,
so no digest can confuse two texts. Most texts differ early, and only the rest is carried on.

Groups are counted before the shuffle, so a text that makes up a third of all rows sends one row a task;
its rows then meet their group's size in a join whose large partitions Spark can split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionlens.llm.stored import stored, unused_name

#: Bytes that the first step reads; each later one reads so many times more.
FIRST_BYTES, MORE = 64, 16


def blanks_as_one_space(text: Column | str) -> Column:
    """A text with each run of ASCII blanks replaced by one space; NULL counts as empty."""
    text = F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit(""))
    return F.regexp_replace(text, r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


def find_copies(docs: DataFrame, key: Column, doc_id: str = "doc_id", keep: list[str] | None = None,
                into: str = "copies") -> DataFrame:
    """Groups rows whose ``key`` text is equal byte for byte and names the row of each group that stays.

    Returns every row with the columns ``keep`` (all by default) and a struct ``into`` of ``keep_id``
    (smallest id of the group), ``group_size`` and ``kept`` (true for one row of each group). A NULL key
    counts as empty. Rows with a NULL id stay only if their group has no other; of repeated rows with one
    id, one stays. A column named like ``into`` is replaced. An empty table gives an empty result.
    """
    ident = F.struct(docs[doc_id].isNull().alias("unknown"), docs[doc_id].alias("id"))
    rows = docs.select(
        F.struct(*(docs[c] for c in keep or docs.columns if c.lower() != into.lower())).alias("row"), ident.alias("ident"),
        F.coalesce(key, F.lit("")).cast("binary").alias("body"), F.lit("").cast("binary").alias("group"))
    found, at, width = [], 1, FIRST_BYTES
    while True:
        rows = rows.withColumn("part", F.substring("body", at, width))
        if not found:  # most texts end here as unique; rows get numbers only once they are stored
            sizes = rows.groupBy("group", "part").agg(F.count("*").alias("n"))
            keep_id, kept, group, done = F.col("ident.id"), F.lit(True), F.col("part"), F.col("n") == 1
        else:
            rows = rows.withColumn("number", F.monotonically_increasing_id())
            sizes = rows.groupBy("group", "part").agg(
                F.count("*").alias("n"), F.min(F.struct("ident", "number")).alias("first"))
            keep_id, kept = F.col("first.ident.id"), F.col("number") == F.col("first.number")
            group = F.col("first.number").cast("string").cast("binary")
            done = (F.col("n") == 1) | (F.octet_length("part") < width)
        copies = F.struct(keep_id.alias("keep_id"), F.col("n").alias("group_size"), kept.alias("kept"))
        split = stored(rows.join(sizes, ["group", "part"]).select(
            "row", "ident", F.when(~done, F.col("body")).alias("body"), group.alias("group"),
            done.alias("done"), copies.alias("copies")), "radix")
        found.append(split.where("done").select("row.*", F.col("copies").alias(into)))
        rows = split.where(~F.col("done")).select("row", "ident", "body", "group")
        if rows.isEmpty():
            return reduce(DataFrame.unionAll, found)
        at, width = at + width, width * MORE


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row of each group of texts that are equal up to white space; columns stay as they are."""
    copies = unused_name(docs, "copies")
    found = find_copies(docs, blanks_as_one_space(docs[text]), doc_id, into=copies)
    return found.where(F.col(copies)["kept"]).drop(copies)
