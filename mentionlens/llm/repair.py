"""Repair of conversations: the cheapest edits after which user and assistant take turns.

A repaired conversation may start with one system turn; then each user turn has an assistant turn after
it. Rows are kept, given another role, or deleted, and empty turns are inserted. The cheapest way to each
state of that pattern survives each row. Survivors are leaves of one tree of edits: edits that no survivor
descends from are forgotten, and those that all descend from are final and leave at once. So memory holds
only what is still open, however long a conversation is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: What each edit costs, and what a kept row that breaks off costs besides.
KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 1, 2, 5, 5
#: States: nothing said yet, or the role that spoke last; each with the roles that may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {"u": "user", "a": "assistant"}


@dataclass(eq=False, slots=True)
class Edit:
    """One edit, made after that of ``parent``.

    It is in use while edits follow it or a state's cheapest way ends with it (``held`` counts those).
    """

    parent: Edit | None
    letter: str = ""
    cost: int = 0
    role: str | None = None
    row: tuple | None = None
    held: int = 0
    after: set[Edit] = field(default_factory=set)


class Survivors:
    """The cheapest edits that lead to each state, for one conversation read row by row."""

    def __init__(self):
        self.root = Edit(None)
        self.best: dict[int, tuple[int, Edit]] = {}
        start = {START: (0, self.root)}
        self._insert(start)
        self._keep(start)

    def _letters(self, edit: Edit) -> str:
        """The letters of all open edits up to this one."""
        letters = []
        while edit is not self.root:
            letters.append(edit.letter)
            edit = edit.parent
        return "".join(reversed(letters))

    def _offer(self, best: dict, state: int, before: int, edit: Edit) -> bool:
        """Takes an edit as the best way to a state if it is cheaper, or as cheap with letters that sort first."""
        cost = before + edit.cost
        if state in best:
            known_cost, known = best[state]
            if cost > known_cost or cost == known_cost and self._letters(edit) >= self._letters(known):
                return False
        best[state] = cost, edit
        return True

    def _insert(self, best: dict) -> None:
        """Lets inserted turns lead from state to state where nothing is cheaper."""
        changed = True
        while changed:
            changed = False
            for state, (cost, edit) in list(best.items()):
                for initial, after in NEXT[state].items():
                    if initial in ROLES:
                        changed |= self._offer(best, after, cost, Edit(edit, "I", INSERT, ROLES[initial]))

    def _keep(self, best: dict) -> None:
        """Makes these the survivors, and forgets edits that only led to earlier ones."""
        for _, edit in best.values():
            edit.held += 1
            while edit.parent and edit not in edit.parent.after:
                edit.parent.after.add(edit)
                edit = edit.parent
        for _, edit in self.best.values():
            edit.held -= 1
            while edit.parent and not edit.held and not edit.after:
                edit.parent.after.discard(edit)
                edit = edit.parent
        self.best = best

    def _final(self) -> Iterator[Edit]:
        """Edits that all survivors share, which leave the tree."""
        while not self.root.held and len(self.root.after) == 1:
            self.root = self.root.after.pop()
            self.root.parent = None
            yield self.root

    def read(self, row: tuple, role: str, must_go: bool, broken_off: bool) -> Iterator[Edit]:
        """Takes in a row and gives the edits that are final now."""
        best: dict[int, tuple[int, Edit]] = {}
        extra = BROKEN_OFF * broken_off
        for state, (cost, edit) in self.best.items():
            self._offer(best, state, cost, Edit(edit, "D", DELETE, None, row))
            for initial, after in {} if must_go else NEXT[state].items():
                if role[:1] == initial:
                    self._offer(best, after, cost, Edit(edit, "K", KEEP + extra, role, row))
                elif initial in ROLES:
                    self._offer(best, after, cost, Edit(edit, "R", REROLE + extra, ROLES[initial], row))
        self._insert(best)
        # No edit leads back to the first two states. Whatever may follow them may follow an assistant turn, except for
        # a system turn, which can be deleted. So they cannot win any more once they cost more than that.
        for state, lead in ((START, DELETE), (SYSTEM, 0)):
            if state in best and best[ASSISTANT][0] + lead < best[state][0]:
                del best[state]
        self._keep(best)
        return self._final()

    def finish(self) -> Iterator[Edit]:
        """The remaining edits, after the last row."""
        ends = [self.best[state] for state in (START, ASSISTANT) if state in self.best]
        self._keep({ASSISTANT: min(ends, key=lambda end: (end[0], self._letters(end[1])))})
        self.best[ASSISTANT][1].held = 0
        return self._final()


def edit_rows(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Edits of conversations whose rows come together and in order."""
    survivors, current, step = None, None, 0

    def told(edits: Iterator[Edit]) -> Iterator[dict]:
        nonlocal step
        for edit in edits:
            row, fault, breaks = edit.row or (None, None, None)
            yield {"conversation": current, "row": row, "fault": fault, "breaks": breaks, "step": step, "edit": edit.letter,
                   "cost": edit.cost, "role": edit.role}
            step += 1

    for batch in batches:
        out = []
        for given in batch.to_pylist():
            if survivors is None or given["conversation"] != current:
                if survivors:
                    out.extend(told(survivors.finish()))
                survivors, current, step = Survivors(), given["conversation"], 0
            fault = given["fault"]
            row = given["row"], fault, given["breaks"]
            out.extend(told(survivors.read(row, given["role"], fault in ("blank", "duplicate"), fault == "truncated")))
        yield pa.RecordBatch.from_pylist(out, schema)
    if survivors:
        yield pa.RecordBatch.from_pylist(list(told(survivors.finish())), schema)


def repair_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The edits that repair each conversation most cheaply, one row each, numbered by ``step`` from 0.

    Rows of a conversation are read by turn (NULL first), then role and text. ``fault`` is the first that applies:
    ``blank``, ``duplicate`` (role and text came before), or ``truncated`` (no ``.``, ``!`` or ``?`` at the end);
    ``breaks`` tells that the role may not follow the one before. ``edit`` is K (kept), R (given another role),
    D (deleted, as blank and duplicate rows must be) or I (an empty turn inserted), ``role`` the role afterwards. Of
    equally cheap repairs the one whose letters sort first is taken.

    ``row`` holds the columns of the given row, NULL for inserted turns; NULL roles and texts count as empty. NULL
    conversations are one conversation. An empty table has no edits. Each conversation is read by one task, in order.
    """
    order = [F.col("turn").asc_nulls_first(), "role", "text", "copy"]
    said = rows.select(F.col(conversation).alias("conversation"), F.struct(*[rows[name] for name in rows.columns]).alias("row"),
                       F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    same = Window.partitionBy("conversation", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    said = said.repartition("conversation").withColumn("copy", F.row_number().over(same))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    pair = F.concat(F.substring(F.lag("role").over(Window.partitionBy("conversation").orderBy(*order)), 1, 1), F.substring("role", 1, 1))
    said = said.select("conversation", "row", "turn", "role", "text", "copy", fault.alias("fault"),
                       F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("breaks"))
    said = said.sortWithinPartitions("conversation", *order).select("conversation", "row", "role", "fault", "breaks")
    schema = (StructType([said.schema["conversation"], said.schema["row"]]).add("fault", "string").add("breaks", "boolean")
              .add("step", "long").add("edit", "string").add("cost", "long").add("role", "string"))
    schema["row"].nullable = True
    return said.mapInArrow(partial(edit_rows, schema=to_arrow_schema(schema)), schema)


def summarize_repairs(edits: DataFrame, turn: str = "turn", text: str = "text") -> DataFrame:
    """Per conversation: missing turns, rows with each fault, breaks between roles, and its repair.

    ``gaps`` are the turn numbers missing between the first and the last; ``audit`` joins the letters of all edits, and
    ``repaired`` the remaining turns as ``role:text`` lines.
    """
    at, was = F.col("row")[turn], F.col("row")[text]
    line = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), F.coalesce(was, F.lit(""))))
    steps = F.array_sort(F.collect_list(F.struct("step", "edit", line.alias("line"))))
    counted = edits.groupBy("conversation").agg(
        F.coalesce(F.max(at) - F.min(at) + 1 - F.count_distinct(at), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if("breaks").alias("illegal"), F.sum("cost").alias("cost"), steps.alias("steps"))
    return counted.select("conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                          F.array_join("steps.edit", "").alias("audit"), F.array_join("steps.line", "\n").alias("repaired"))
