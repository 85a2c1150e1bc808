"""Text Column helpers: space trimming, search text and keyword matching.

Matching is substring-based by default: no word boundaries, overlapping
keywords all count ("bagel" finds gel and bagel).  ``whole_word=True`` only
counts occurrences not touching a letter or digit.  The keywords are one constant
array, filtered by what each text contains, whether there are thirty or many
thousands.

``with_keyword_hits`` evaluates the searched text and the tags exactly once
per row.  The text is projected into its own column (inside the per-keyword
conditions Spark would re-evaluate the lower-casing once per keyword), and
the tags come out of a one-row outer generator: a later filter on them (say,
"at least one keyword") then stays above the generator instead of being
pushed below it with the whole tag expression inlined a second time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 only (tabs, no-break spaces stay)."""
    return F.trim(col)


def normalize_name(col: Column) -> Column:
    """Lower-case (Unicode default) and trim spaces: the join key of names."""
    return F.lower(F.trim(col))


def search_text(title: Column, description: Column) -> Column:
    """lower(title) + ' ' + lower(description), a NULL title counting as ''."""
    return F.concat(F.lower(F.coalesce(title, F.lit(""))), F.lit(" "), F.lower(description))


_BETWEEN = "\x00"
"""Separates keywords in one constant; no text or keyword holds it."""


_WORD_START = r"(?<![\p{L}\p{Nd}]{1,2})"
"""No letter or digit comes before. Looking back counts 16-bit units, of which rare letters have two."""


def quoted(term: Column) -> Column:
    """A regular expression that matches just the characters of ``term``."""
    return F.concat(F.lit(r"\Q"), F.replace(term, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def words_around(text: Column, term: Column) -> Column:
    """Distinct words that hold ``term``: each occurrence with all letters and digits that directly adjoin it.

    Overlapping occurrences all count. A word is looked for at each place where no letter or digit comes before.
    """
    run = F.lit(r"[\p{L}\p{Nd}]*")
    word = F.concat(F.lit(_WORD_START + "(?=("), run, quoted(term), run, F.lit("))"))
    return F.array_distinct(F.regexp_extract_all(text, word, F.lit(1)))


def keyword_hits(text: Column, keywords: Sequence[str], whole_word: bool = False) -> Column:
    """Array of the keywords found in ``text``, in the given order.

    ``text`` must already be lower-cased if matching is meant to ignore case.
    A NULL text finds nothing (an empty array).
    """
    if not keywords:
        return F.array().cast("array<string>")
    terms = F.split(F.lit(_BETWEEN.join(keywords)), _BETWEEN)  # folds to one constant array, of any length

    def found(term: Column) -> Column:
        if not whole_word:
            return text.contains(term)
        bounded = F.concat(F.lit(_WORD_START), quoted(term), F.lit(r"(?![\p{L}\p{Nd}])"))
        # The substring test is cheap and spares most texts the regex.
        return text.contains(term) & F.regexp_like(text, bounded)

    return F.coalesce(F.filter(terms, found), F.array().cast("array<string>"))


def with_keyword_hits(df: DataFrame, text: Column, out: str, keywords: Sequence[str],
                      whole_word: bool = False) -> DataFrame:
    """Add ``out`` = keyword_hits(text), computing ``text`` and the tags once per row."""
    staged = df.withColumn("_search_text", text)
    tags = keyword_hits(F.col("_search_text"), keywords, whole_word).alias(out)
    return staged.select(*df.columns, F.inline_outer(F.array(F.struct(tags))))
