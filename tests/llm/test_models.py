"""Classifiers on rows built for the test: held-out accuracy and odd texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from mentionlens.llm import language, quality, samples, toxicity

ENGLISH = "the of and to in is that for with this from are was not have they which their there about".split()
GERMAN = "der die und das ist nicht mit sich auch auf eine werden haben wurde zwischen durch über gegen schon immer".split()
ODD = [(-1, None, None), (-2, "", "en"), (-3, "123 !?", "de"), (-4, "½ ² Ⅳ ①", "de")]


def prose(words: list[str], seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(words, k=n))


def test_languages(spark):
    rows = [(i, prose(GERMAN if i % 2 else ENGLISH, i), "de" if i % 2 else "en") for i in range(80)]
    docs = spark.createDataFrame(rows + ODD, "doc_id long, text string, lang string")
    found = docs.select("doc_id", "lang", language.language_of("text", language.fit_languages(docs.where("doc_id < 40"))).alias("f"))
    for row in found.collect():
        assert row.f.nearest == (row.lang if row.doc_id >= 0 else "und") and 0 <= row.f.score <= 1
    foreign = spark.createDataFrame([("zzyzx qwq xkcd " * 9,)], "text string")
    model = language.fit_languages(docs)
    assert not foreign.select(language.language_of("text", model)["accepted"]).first()[0]
    nothing = language.fit_languages(docs.where("false"))
    assert docs.select(language.language_of("text", nothing)["nearest"]).distinct().collect()[0][0] == "und"


def test_samples_are_bounded_repeatable_and_filtered_before_the_shuffle(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 100 == 0).cast("int").alias("label"), F.lit(1).alias("_n"))
    chosen = samples.first_by_hash(rows, "label", "id", 60)
    assert {row.label: row["count"] for row in chosen.groupBy("label").count().collect()} == {0: 60, 1: 50}
    assert chosen.columns == rows.columns and not chosen.exceptAll(samples.first_by_hash(rows.repartition(3), "label", "id", 60)).count()
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_misspelled_and_quoted_terms():
    lexicon = toxicity.Lexicon({"disgusting": 2, "moron": 1, "scum": 0}, ["idio"])
    expected = {"disgusting": 0, "disgustng": 1, "disgussting": 1, "disgstin": 2, "dsgstin": None, "moron": 0, "morn": 1, "boron": 1,
                "scum": 0, "scun": None, "idiots": 0, "idol": None, "moronic": None,
                "oron": 1, "mmoron": 1, "isgusting": 1, "tisgustin": 2, "cum": None, "adiot": None}
    assert {word: lexicon.match(word) for word in expected} == expected
    assert toxicity.evidence("You moron! He said: scum.", lexicon) == {"quoted": 2}
    assert toxicity.evidence("You moron. " + "far away " * 5 + "you dissgusting thing", lexicon) == {"exact": 1, "misspelled": 1}


def test_everyday_words_that_differ_in_the_first_letter_are_no_matches():
    insult = [f"{a} moron {b}" for a in ENGLISH for b in ENGLISH[:5]]  # made up for the test
    clean = [prose(ENGLISH, i) for i in range(400)]
    assert toxicity.learn(insult, clean)["words"] == {"moron": 1}
    assert toxicity.learn(insult, [*clean, "boron is an element"])["words"] == {"moron": 0}


def test_toxicity_is_learned_from_labels(spark):
    rows, labels = [], []
    for i in range(300):
        toxic = i % 5 == 0
        words = prose(ENGLISH, i).split()
        if toxic:
            words[i % 50 + 1 : i % 50 + 1] = ["pathetic"]  # an insult made up for the test
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    rows += [(-1, None), (-2, ""), (1000, "you are so pathetik " + prose(ENGLISH, 1))]
    docs, known = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels + [(5, None), (None, 1)], "doc_id long, toxic int")
    scores = dict(docs.select("doc_id", toxicity.toxicity("text", toxicity.fit_toxicity(docs, known.where("doc_id < 200")))).collect())
    assert all((scores[i] >= 0.5) == bool(toxic) for i, toxic in labels)
    assert scores[-1] == scores[-2] < 0.5 <= scores[1000]
    unlearned = toxicity.fit_toxicity(docs, known.where("false"))
    assert docs.where(toxicity.toxicity("text", unlearned) >= 0.5).count() == 0


def test_quality_rules(spark):
    rows = [(i, prose(ENGLISH, i) if i % 3 else prose(["$$$", "###", "the"], i), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame(rows + [(-1, None, None), (-2, "", None)], "doc_id long, text string, label int")
    measured, names = quality.with_statistics(docs)
    model = quality.fit_rules(measured.where("doc_id < 200"), names, "label")
    assert 0 < len(model[1]) < 100
    scored = measured.select("doc_id", "label", quality.rule_score(model, names).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.5) == bool(r.label) for r in scored if r.label is not None)
    assert quality.fit_rules(measured.where("false"), names, "label") == (0.0, [])
    assert quality.fit_rules(measured.where("label = 1"), names, "label")[0] > 0
