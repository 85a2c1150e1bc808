"""Toxicity scores from a learned lexicon, tolerant of misspellings and aware of quotation.

The lexicon is learned from labelled texts: words and word beginnings that occur in many different
surroundings in toxic texts and hardly in others. Counting surroundings, not texts, keeps copies of one
toxic text from making all its words suspect. Its trie is run together with the Levenshtein automaton of
each text word; the states met are kept, so a word costs one lookup per letter.

A match counts by the kind of evidence it is: spelled exactly or not, and bare or inside a window with
quotation marks or words of reporting. How reliable each kind is, is learned from the same texts.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionlens.llm.samples import labelled_sample

#: Toxic and clean labelled documents that the model is fitted on at most. The surroundings of every word of
#: the toxic ones are held in one task's memory; the clean ones only tell which words are harmless.
TOXIC_SAMPLE, CLEAN_SAMPLE = 1500, 5000
#: Lengths of word beginnings that may enter the lexicon.
STEMS = range(4, 9)
#: Words on either side that show whether a match is quoted.
WINDOW = 6
QUOTES = "\"“”„«»‹›"
#: Words that report what someone else said or name a word as a word: English, French, German, Spanish.
REPORTING = set("said says called wrote quote quoted term word dit appelle mot cite sagte nannte wort zitat dijo llama palabra cita".split())
#: Prior belief, as texts seen and toxic ones among them, for the kinds of evidence and for none.
PRIOR = {"exact": (4, 3.6), "misspelled": (4, 3), "quoted": (4, 1), "none": (10, 0.5)}

word_spans = re.compile(r"[^\W\d_]+").finditer
words_of = re.compile(r"[^\W\d_]+").findall


class Lexicon:
    """Trie of words and word beginnings, matched within an edit distance that grows with length.

    A beginning matches exactly, whatever follows.
    """

    def __init__(self, words: dict[str, int], stems: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.edits, self.ends, self.stem = [0], [-1], [False]  # by node: edits allowed below it and at it
        for word, edits in [*words.items(), *((stem, 0) for stem in stems)]:
            node = 0
            for letter in word:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.edits.append(0)
                    self.ends.append(-1)
                    self.stem.append(False)
                node = self.next[node][letter]
                self.edits[node] = max(self.edits[node], edits)
            self.edits[0] = max(self.edits[0], edits)
            self.ends[node] = max(self.ends[node], edits)
        for stem in stems:
            node = 0
            for letter in stem:
                node = self.next[node][letter]
            self.stem[node] = True
        self.letters = {letter for children in self.next for letter in children}
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.verdicts: list[int | None] = []
        self.dead, self.found = self._state(frozenset()), self._state(frozenset([(-1, 0)]))
        self.start = self._state(self._skip({(0, 0)}))

    def _skip(self, places: set[tuple[int, int]]) -> frozenset:
        """Adds the places reached by leaving out letters of lexicon words; keeps the fewest edits of each."""
        least: dict[int, int] = {}
        todo = sorted(places, key=lambda place: -place[1])
        while todo:
            node, edits = todo.pop()
            if edits <= self.edits[node] and edits < least.get(node, 99):
                least[node] = edits
                todo += [(child, edits + 1) for child in self.next[node].values()]
        return frozenset(least.items())

    def _state(self, places: frozenset) -> int:
        if any(node >= 0 and self.stem[node] and edits == 0 for node, edits in places):
            return self.found
        if places not in self.states:
            self.states[places] = len(self.sets)
            self.sets.append(places)
            self.moves.append({})
            ends = [edits for node, edits in places if node < 0 or edits <= self.ends[node]]
            self.verdicts.append(min(ends, default=None))
        return self.states[places]

    def _move(self, state: int, letter: str) -> int:
        places = set()
        for node, edits in self.sets[state]:
            places.add((node, edits + 1))
            places.update((child, edits + (own != letter)) for own, child in self.next[node].items())
        return self._state(self._skip(places))

    def match(self, word: str) -> int | None:
        """Edits between a word and the nearest lexicon entry that allows them; None if there is none."""
        state = self.start
        for letter in word:
            if state <= self.found:
                break
            letter = letter if letter in self.letters else ""
            move = self.moves[state].get(letter)
            if move is None:
                move = self.moves[state][letter] = self._move(state, letter)
            state = move
        return self.verdicts[state]


def evidence(text: str, lexicon: Lexicon) -> Counter[str]:
    """Number of matches of each kind in a text."""
    text = text.lower()
    match, kinds = lexicon.match, Counter()
    suspects = {word for word in set(words_of(text)) if match(word) is not None}
    if suspects:
        spans = list(word_spans(text))
        for i, span in enumerate(spans):
            if span[0] in suspects:
                near = spans[max(0, i - WINDOW) : i + WINDOW + 1]
                before, after = text[near[0].start() : span.start()], text[span.end() : near[-1].end() + 1]
                quoted = any(q in before for q in QUOTES) and any(q in after for q in QUOTES)
                quoted = quoted or any(w[0] in REPORTING for w in near)
                kinds["quoted" if quoted else "misspelled" if match(span[0]) else "exact"] += 1
    return kinds


def allowed_edits(word: str) -> int:
    return 0 if len(word) < 5 else 1 if len(word) < 9 else 2


def learn(toxic: list[str], clean: list[str]) -> dict:
    """Lexicon and reliability of each kind of evidence, from texts of both classes."""

    def terms(word: str) -> list[str]:
        return [word, *(word[:n] + "*" for n in STEMS if n <= len(word))]

    around: dict[str, set[int]] = defaultdict(set)
    for text in toxic:
        words = ["", *words_of(text.lower()), ""]
        for before, word, after in zip(words, words[1:], words[2:]):
            for term in terms(word):
                around[term].add(hash((before, after)))
    harmless = Counter(term for text in clean for word in set(words_of(text.lower())) for term in terms(word) if term in around)
    share = sum(map(len, toxic)) / max(1, sum(map(len, toxic)) + sum(map(len, clean)))
    # A term is telling if chance alone would hardly give any term so many toxic surroundings and no others.
    telling = {term for term, places in around.items()
               if len(term) > 2 and len(places) >= 4 and harmless[term] <= 0.02 * len(places)
               and share ** len(places) * len(around) < 0.01}
    stems = {t[:-1] for t in telling if t[-1] == "*" and not any(t[:n] + "*" in telling for n in STEMS if n < len(t) - 1)}
    words = {t: allowed_edits(t) for t in telling if t[-1] != "*"}
    everyday = {word for text in clean for word in words_of(text.lower())}
    loose, single = Lexicon(words, []), {}
    for close in filter(loose.match, everyday):  # an entry that resembles everyday words must be exact
        for word in [w for w, edits in words.items() if edits and abs(len(w) - len(close)) <= edits]:
            single[word] = single.get(word) or Lexicon({word: words[word]}, [])
            if single[word].match(close):
                words[word] = 0
    model = {"words": words, "stems": sorted(stems)}
    lexicon, seen = Lexicon(words, model["stems"]), {kind: list(prior) for kind, prior in PRIOR.items()}
    for label, texts in enumerate((clean, toxic)):
        for text in texts:
            kinds = evidence(text, lexicon)
            strongest = next((kind for kind in PRIOR if kinds[kind]), "none")
            seen[strongest][0] += 1
            seen[strongest][1] += label
    return model | {"reliability": {kind: hits / n for kind, (n, hits) in seen.items()}}


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", doc_id: str = "doc_id") -> str:
    """Learns a model from a bounded sample of the labelled documents (label 0 or 1), as JSON text.

    Without labelled documents, nothing is taken for toxic.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: tuple[list[str], list[str]] = ([], [])
        for batch in batches:
            for value, toxic in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                texts[toxic].append(value)
        yield pa.RecordBatch.from_arrays([pa.array([json.dumps(learn(texts[1], texts[0]))])], ["model"])

    known = labels.select(doc_id, (F.col(label) > 0).cast("int").alias(label))
    sample = labelled_sample(docs, known, label, F.when(F.col("label") == 1, TOXIC_SAMPLE).otherwise(CLEAN_SAMPLE), doc_id, text)
    model = sample.repartition(1).mapInArrow(fit, "model string").first()
    return model["model"] if model else json.dumps(learn([], []))


@lru_cache(maxsize=4)
def _lexicon(model: str) -> tuple[Lexicon, dict[str, float]]:
    spec = json.loads(model)
    return Lexicon(spec["words"], spec["stems"]), spec["reliability"]


def toxicity(text: Column | str, model: str) -> Column:
    """Score of whole texts from 0 to 1, 0.5 and more for toxic; NULL counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        lexicon, reliability = _lexicon(model)
        scores = []
        for value in texts:
            kinds = evidence(value.as_py() or "", lexicon)
            strongest = next((kind for kind in PRIOR if kinds[kind]), "none")
            base = reliability[strongest]
            scores.append(base + (1 - base) * (base - 0.5) * (1 - 1 / max(1, kinds.total())) if base > 0.5 else base)
        return pa.array(scores, pa.float64())

    return score(text)
