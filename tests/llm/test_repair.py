"""Conversation repair against a search through all edits."""

from __future__ import annotations

import random
import re
from functools import lru_cache

from mentionlens.llm.repair import Survivors, repair_conversations, summarize_repairs

PATTERN = re.compile("(s?(ua)+)?").fullmatch


def cheapest(rows: tuple[tuple[str, str | None], ...]) -> tuple[int, str]:
    """Cost and letters of the best repair, by trying every edit; rows are pairs of initial and fault."""

    @lru_cache(maxsize=None)
    def best(at: int, last: str, inserted: int) -> tuple[int, str] | None:
        options = []
        if at < len(rows):
            initial, fault = rows[at]
            options.append((2, "D", at + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                options += [(extra, "K", at + 1, initial, 0)] + [(1 + extra, "R", at + 1, new, 0) for new in "ua"]
        if inserted < 3:
            options += [(5, "I", at, new, inserted + 1) for new in "ua"]
        found = [(0, "")] if at == len(rows) and last in ("", "a") else []
        for cost, letter, then, new, count in options:
            if letter == "D" or last + new in ("s", "u", "su", "ua", "au"):
                rest = best(then, new, count)
                found += [(cost + rest[0], letter + rest[1])] if rest else []
        return min(found, default=None)

    return best(0, "", 0)


def test_equals_a_search_through_all_edits():
    rng = random.Random(1)
    for _ in range(1500):
        rows = tuple((rng.choice("suuaa "), rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 7)))
        survivors, edits = Survivors(), []
        for initial, fault in rows:
            edits += survivors.read((), initial, fault in ("blank", "duplicate"), fault == "truncated")
        edits += survivors.finish()
        assert (sum(e.cost for e in edits), "".join(e.letter for e in edits)) == cheapest(rows), rows
        assert PATTERN("".join(e.role[0] for e in edits if e.role))


def test_memory_stays_bounded_in_long_conversations():
    survivors, done, most = Survivors(), 0, 0
    for i in range(20_000):
        done += sum(1 for _ in survivors.read((), "uaauu"[i % 5], i % 7 == 0, i % 11 == 0))
        most = max(most, i + 1 - done)
    assert most < 50


def test_worked_conversations(spark):
    # Made up for the test: a broken chat, a sound one, repeated and empty turns, and missing values.
    rows = [(1, 0, "user", "Hi.", 1), (1, 1, "user", "Are you there?", 1), (1, 4, "assistant", "Yes!\n", 1),
            (2, 0, "system", "Be kind.", 1), (2, 1, "user", "Hi.", 1), (2, 2, "assistant", "Hello.", 1),
            (3, 0, "user", "Hi.", 1), (3, 0, "user", "Hi.", 1), (3, 1, "assistant", " \t", 1), (3, 2, "assistant", "Hel", 1),
            (4, None, None, None, 1), (None, None, "user", "Lost.", 1)]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, step int")
    edits = repair_conversations(given)
    assert {row.row.step for row in edits.collect() if row.row} == {1}
    found = {row.conversation: tuple(row)[1:] for row in summarize_repairs(edits).collect()}
    assert found == {
        1: (2, 0, 0, 0, 1, 2, "DKK", "user:Are you there?\nassistant:Yes!\n"),
        2: (0, 0, 0, 0, 0, 0, "KKK", "system:Be kind.\nuser:Hi.\nassistant:Hello."),
        3: (0, 1, 1, 1, 2, 8, "DDDD", ""),
        4: (0, 1, 0, 0, 0, 2, "D", ""),
        None: (0, 0, 0, 0, 0, 2, "D", ""),
    }
    assert summarize_repairs(repair_conversations(given.where("false"))).count() == 0
