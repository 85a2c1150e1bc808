"""The food vocabulary: searched keywords, synonyms and categories.

A vocabulary is configuration-sized data (tens to a few thousand terms).  It is
turned into literal Column expressions so matching and canonicalisation stay
inside whole-stage code generation; ``from_lexicon`` refuses tables larger
than ``max_terms`` rather than pulling an unbounded table to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The default searched keywords, in the order tags are listed.
DEFAULT_KEYWORDS = (
    "carb", "carbs", "carbohydrate", "protein", "fat", "banana", "oatmeal", "pasta",
    "rice", "egg", "chicken", "gel", "energy gel", "bar", "protein bar", "coffee",
    "sports drink", "hydration", "yogurt", "milk", "sweet potato", "quinoa", "salmon",
    "avocado", "nuts", "berries", "bread", "bagel", "smoothie", "fruit",
)

# Default synonym forms and the canonical food name each one becomes.
DEFAULT_SYNONYMS = {
    "carb": "carbohydrates", "carbs": "carbohydrates",
    "carbohydrate": "carbohydrates", "carbohydrates": "carbohydrates",
    "protein bar": "protein bar", "bars": "protein bar",
    "bar": "protein bar", "energy bar": "protein bar",
    "gel": "energy gel", "gels": "energy gel",
    "energy gel": "energy gel", "energy gels": "energy gel",
}

# Default food categories, by canonical food name.
DEFAULT_MACRONUTRIENTS = ("carbohydrates", "protein", "fat")
DEFAULT_SPORTS_NUTRITION = ("protein bar", "energy gel", "energy bar", "sports drink")
DEFAULT_WHOLE_FOODS = (
    "egg", "banana", "rice", "oatmeal", "pasta", "chicken", "yogurt", "milk", "coffee", "fruit",
)


@dataclass(frozen=True)
class Vocabulary:
    """Keywords in match order, synonym map and three category sets."""

    keywords: tuple[str, ...]
    synonyms: dict[str, str] = field(default_factory=dict)
    macronutrients: frozenset[str] = frozenset()
    sports_nutrition: frozenset[str] = frozenset()
    whole_foods: frozenset[str] = frozenset()
    unsearched: tuple[str, ...] = ()
    """Canonical names that are no keywords themselves."""

    @classmethod
    def default(cls) -> "Vocabulary":
        return cls(
            keywords=DEFAULT_KEYWORDS,
            synonyms=dict(DEFAULT_SYNONYMS),
            macronutrients=frozenset(DEFAULT_MACRONUTRIENTS),
            sports_nutrition=frozenset(DEFAULT_SPORTS_NUTRITION),
            whole_foods=frozenset(DEFAULT_WHOLE_FOODS),
        )

    @classmethod
    def from_lexicon(cls, lexicon: DataFrame, max_terms: int = 100_000) -> "Vocabulary":
        """Build from a lexicon table of at most ``max_terms`` rows.

        Columns: keyword, match_order (NULL for forms used only as synonyms),
        canonical_name and the three category flags of the canonical name.
        """
        rows = (lexicon.select("keyword", "match_order", "canonical_name", "is_macronutrient",
                               "is_sports_nutrition", "is_whole_food")
                .where(F.col("keyword").isNotNull()).limit(max_terms + 1).collect())
        if len(rows) > max_terms:
            raise ValueError(f"the lexicon has over {max_terms} terms")
        searched = sorted((r for r in rows if r.match_order is not None),
                          key=lambda r: (r.match_order, r.keyword))
        synonyms = {r.keyword: r.canonical_name for r in rows
                    if r.canonical_name is not None and r.canonical_name != r.keyword}

        def flagged(flag: str) -> frozenset[str]:
            return frozenset(r.canonical_name for r in rows if r.canonical_name and getattr(r, flag))

        return cls(
            keywords=tuple(r.keyword for r in searched),
            synonyms=synonyms,
            macronutrients=flagged("is_macronutrient"),
            sports_nutrition=flagged("is_sports_nutrition"),
            whole_foods=flagged("is_whole_food"),
            unsearched=tuple(sorted(r.keyword for r in rows if r.match_order is None and r.canonical_name == r.keyword)),
        )

    def forms(self) -> dict[str, str]:
        """Every form a food is written in, with its canonical name."""
        return {form: form for form in (*self.keywords, *self.unsearched)} | self.synonyms

    # Column builders -----------------------------------------------------

    def canonical(self, name: Column) -> Column:
        """Map a lower-cased, trimmed term to its canonical name; unknown terms pass."""
        pairs = {k: v for k, v in self.synonyms.items() if k != v}
        if not pairs:
            return name
        mapping = F.create_map(*[F.lit(x) for kv in sorted(pairs.items()) for x in kv])
        return F.coalesce(F.try_element_at(mapping, name), name)

    def food_of(self, word: Column) -> Column:
        """The canonical name of a word that is a form of some food, NULL for any other word."""
        forms = [F.lit(x) for pair in sorted(self.forms().items()) for x in pair]
        return F.try_element_at(F.create_map(*forms), word) if forms else F.lit(None).cast("string")

    def flags(self, name: Column) -> dict[str, Column]:
        """The three never-NULL category flags of a canonical name."""
        def member(values: frozenset[str]) -> Column:
            if not values:
                return F.lit(False)
            return F.coalesce(name.isin(sorted(values)), F.lit(False))

        return {
            "is_macronutrient": member(self.macronutrients),
            "is_sports_nutrition": member(self.sports_nutrition),
            "is_whole_food": member(self.whole_foods),
        }

    def category(self, name: Column) -> Column:
        """One label per canonical name: macronutrient, sports_nutrition, whole_food or other."""
        flags = self.flags(name)
        return (F.when(flags["is_macronutrient"], F.lit("macronutrient"))
                .when(flags["is_sports_nutrition"], F.lit("sports_nutrition"))
                .when(flags["is_whole_food"], F.lit("whole_food"))
                .otherwise(F.lit("other")))
