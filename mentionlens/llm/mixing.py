"""Mixing sources to target weights by a temperature.

The token share of each source is raised to an exponent between 0 (all sources equal) and 1 (as they are),
and no source is repeated more often than a limit allows, so that a tiny source, which reaches the limit at
once, does not hold back the others. The exponent is searched for so that the mixture reaches a wanted
entropy, or comes as close to it as the limit allows. Each source then gets its part of a token budget: whole
passes over its documents, and one pass that stops when the budget is spent.

Every pass has a random order of its own: a document's place is a hash of its id, text and pass, and equal
ranges of places are blocks. Blocks are added up first, so that only the block in which the budget ends is
looked at document by document, and no source has to be sorted in one task.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.llm.stored import stored

#: Mean tokens of a block.
BLOCK_TOKENS = 1_000_000
#: Times that a document may be seen.
MAX_REPEATS = 2.0
#: A mixture that is as varied as one of this part of its sources in equal shares counts as evened out.
EVENNESS = 0.8
#: Parts into which one step of the search cuts the range of exponents, and the steps.
PARTS, STEPS = 32, 4
PLACES = 2.0**63


def word_tokens(text: Column | str) -> Column:
    """Words, numbers and signs of a text, at least one: a measure of length that needs no tokenizer."""
    return F.greatest(F.lit(1), F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{M}]+|\p{N}+|[^\s\p{L}\p{M}\p{N}]"))).cast("long")


def place(ident: Column, turn: Column | int) -> Column:
    """A document's place in the order of one pass, from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(ident, F.lit(turn) if isinstance(turn, int) else turn.cast("int")), 1)


def repeats(share: Column, most: float, exponent: float, max_repeats: float) -> Column:
    """How often a source is seen if the largest one is seen once."""
    return F.least(F.lit(float(max_repeats)), F.pow(F.lit(most) / share, F.lit(1.0 - exponent)))


def find_exponent(shares: DataFrame, most: float, max_repeats: float, entropy: float) -> float:
    """The largest exponent that gives the wanted entropy (in nats), or the one that comes closest to it.

    ``shares`` has one row for each source, which stays where it is; each step brings back a few sums.
    """
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        tried = [low + (high - low) * i / PARTS for i in range(PARTS + 1)]
        drawn = [F.col("share") * repeats(F.col("share"), most, a, max_repeats) for a in tried]
        sums = shares.agg(*(F.sum(d) for d in drawn), *(F.sum(d * F.ln(d)) for d in drawn)).first()
        reached = [log(z) - s / z for z, s in zip(sums, sums[len(tried):])]
        enough = [i for i, e in enumerate(reached) if e >= entropy]
        if not enough:
            return tried[reached.index(max(reached))]
        if enough[-1] == PARTS:
            return high
        low, high = tried[enough[-1]], tried[enough[-1] + 1]
    return low


def plan_mixture(docs: DataFrame, source: str = "source", text: str = "text", doc_id: str = "doc_id",
                 max_repeats: float = MAX_REPEATS, entropy: float | None = None, evenness: float = 1.0,
                 budget: float | None = None) -> DataFrame:
    """One row for each source: ``tokens``, ``weight``, whole ``passes``, and the place ``cut`` of the last one.

    The mixture reaches ``entropy`` (in nats), by default that of the part ``evenness`` of all sources in
    equal shares, if ``max_repeats`` allows it. Without a ``budget`` in tokens, it is the least for which every
    document is seen once.
    """
    ident = F.xxhash64(docs[doc_id], docs[text])
    sized = stored(docs.select(docs[source].alias("source"), ident.alias("ident"), word_tokens(docs[text]).alias("n")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("n").alias("tokens"))
    everything = totals.agg(F.sum("tokens")).first()[0]
    if everything is None:
        return totals.select("source", "tokens", F.lit(1.0).alias("weight"), F.lit(1).alias("passes"), F.lit(-1).cast("long").alias("cut"))
    shares = stored(totals.withColumn("share", F.col("tokens") / everything), "shares")
    most, sources = shares.agg(F.max("share"), F.count("*")).first()
    exponent = find_exponent(shares, most, max_repeats, log(evenness * sources) if entropy is None else entropy)
    drawn = F.col("share") * repeats(F.col("share"), most, exponent, max_repeats)
    total = shares.agg(F.sum(drawn)).first()[0]
    quota = drawn / total * (total * everything if budget is None else budget)
    passes = F.floor(quota / F.col("tokens") + 1e-9).cast("int")
    plan = shares.select("source", "tokens", (drawn / total).alias("weight"), passes.alias("passes"),
                         (quota - passes * F.col("tokens")).alias("rest"), F.ceil(F.col("tokens") / BLOCK_TOKENS).alias("blocks"))
    # Where the last pass of each source ends: first the block, then the document in it.
    placed = sized.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "rest", "n", place(F.col("ident"), F.col("passes")).alias("place"), "blocks")
    placed = placed.withColumn("block", F.floor(F.col("place") / PLACES * F.col("blocks")))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("source", "block", "rest").agg(F.sum("n").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    last = blocks.where("before <= rest and before + n > rest").select(F.col("source").alias("of"), F.col("block").alias("in_block"), "before")
    inside = placed.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in_block")))
    so_far = F.col("before") + F.sum("n").over(Window.partitionBy("source").orderBy("place"))
    inside = inside.withColumn("over", so_far > F.col("rest")).where("over").groupBy("source").agg((F.min("place") - 1).alias("cut"))
    inside = inside.withColumnRenamed("source", "of")
    return stored(plan.join(inside, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "tokens", "weight", "passes", F.coalesce("cut", F.lit(-1)).alias("cut")), "mixture")


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text", doc_id: str = "doc_id",
                into: str | None = None, **targets) -> DataFrame:
    """``docs`` with each row as often as its source's weight asks for.

    If ``into`` names a column, new or not, it gets a struct of the ``turn`` (pass over the source, from 0), the ``place``
    in the order of that pass, and the source's ``weight``. A NULL source is a source of its own; NULL texts
    count one token, as empty ones do; fully repeated rows share their places. An empty table gives an empty
    result. ``targets`` are those of :func:`plan_mixture`.
    """
    kept = [docs[name] for name in docs.columns if not into or name.lower() != into.lower()]
    row, plan = F.struct(*kept).alias("row"), plan_mixture(docs, source, text, doc_id, **targets)
    keyed = docs.select(row, docs[source].alias("of"), F.xxhash64(docs[doc_id], docs[text]).alias("ident"))
    turns = keyed.join(plan, F.col("of").eqNullSafe(F.col("source"))).withColumn("turn", F.explode(F.sequence(F.lit(0), "passes")))
    turns = turns.withColumn("place", place(F.col("ident"), F.col("turn"))).where("turn < passes or place <= cut")
    return turns.select("row.*", *([F.struct("turn", "place", "weight").alias(into)] if into else []))
