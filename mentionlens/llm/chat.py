"""Chat conversations as packed token sequences in which shared beginnings appear once.

Each turn becomes ``<s>role``, a line break, the text and ``</s>``. Strings in a text that could pass for
such a mark get a backslash inside, which reading takes out again.

Conversations are sorted by their turns, so those that begin alike lie side by side, in the depth-first
order of the tree that they form. A pack holds a part of that order: the tokens of each turn once, right
after those of the turn before it in one of its conversations. Position ids count along a conversation,
and each token says up to where in the pack it is visible, which are the turns that build on it. That is
all that attention needs to keep the conversations apart.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionlens.llm.bpe import read_tokenizer, text_encoder, token_bytes

#: Tokens and conversations after which a pack is closed; a longer conversation has a pack to itself.
PACK_TOKENS, PACK_CONVERSATIONS = 16_384, 1_000

MARKS = r"/?s>|/?INST\]|\|endoftext\|>"
marks = re.compile(rf"([<\[])(\\*)({MARKS})")
escaped_marks = re.compile(rf"([<\[])\\(\\*)({MARKS})")

PACK = ("pack long, token_ids array<int>, position_ids array<int>, visible_to array<int>, loss array<boolean>, "
        "turns array<struct<before:int, start:int, end:int>>, conversations array<struct<conv_id:long, turn:int>>")
READ = "conv_id long, formatted string, turns array<struct<role:string, text:string>>, loss_text string"


def format_turn(role: str | None, text: str | None) -> tuple[str, str, str]:
    """Opening mark, text and closing mark of a turn, with mark-like strings inside escaped."""
    role = (role or "").encode("unicode_escape").decode()
    return f"<s>{marks.sub(r'\1\\\2\3', role)}\n", marks.sub(r"\1\\\2\3", text or ""), "</s>"


def read_turn(turn: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, _, text = turn.removeprefix("<s>").removesuffix("</s>").partition("\n")
    return escaped_marks.sub(r"\1\2\3", role).encode().decode("unicode_escape"), escaped_marks.sub(r"\1\2\3", text)


class Pack:
    """The tree of some neighbouring conversations, in depth-first order."""

    def __init__(self):
        self.ids, self.positions, self.loss = array("i"), array("i"), []
        self.turns: list[list[int]] = []  # turn before, first token, end of its tokens, end of what builds on it
        self.path: list[tuple[tuple, int]] = []  # turns of the latest conversation and their numbers
        self.conversations: list[tuple[int, int]] = []

    def add(self, conv_id: int, turns: list[tuple], encode) -> None:
        shared = 0
        while shared < min(len(self.path), len(turns)) and self.path[shared][0] == turns[shared]:
            shared += 1
        self._close(shared)
        for turn in turns[shared:]:
            before = self.path[-1][1] if self.path else -1
            position = self.positions[self.turns[before][2] - 1] + 1 if self.path else 0
            start = len(self.ids)
            for part, text in enumerate(format_turn(*turn)):
                at = len(self.ids)
                encode(text, self.ids)
                self.loss += [turn[0] == "assistant" and part == 1] * (len(self.ids) - at)
            self.positions.extend(range(position, position + len(self.ids) - start))
            self.path.append((turn, len(self.turns)))
            self.turns.append([before, start, len(self.ids), 0])
        self.conversations.append((conv_id, self.path[-1][1]))

    def _close(self, depth: int) -> None:
        for _, number in self.path[depth:]:
            self.turns[number][3] = len(self.ids)
        del self.path[depth:]

    def row(self, number: int) -> dict:
        self._close(0)
        visible = np.repeat([t[3] for t in self.turns], [t[2] - t[1] for t in self.turns]).tolist()
        return {"pack": number, "token_ids": self.ids.tolist(), "position_ids": self.positions.tolist(), "visible_to": visible,
                "loss": self.loss, "turns": [{"before": t[0], "start": t[1], "end": t[2]} for t in self.turns],
                "conversations": [{"conv_id": c, "turn": t} for c, t in self.conversations]}


def arrow_type(columns: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(columns))


def pack_conversations(rows: DataFrame, tokenizer_path: str, conv_id: str = "conv_id", turn: Column | str = "turn",
                       role: str = "role", text: str = "text") -> DataFrame:
    """Packs of all conversations; one row holds the tokens of a pack and whatever training needs with them.

    ``visible_to`` bounds the places from which a token may be attended to, ``loss`` marks the tokens of
    assistants' texts, ``turns`` gives the token range of each turn and the turn before it, and
    ``conversations`` the last turn of each conversation. NULL roles and texts count as empty. Every row is
    a turn, repeated ones too; turns with equal numbers are ordered by role and text. Rows without a
    conversation id are left out. One conversation has to fit in a task's memory.
    """
    file, schema = read_tokenizer(tokenizer_path), arrow_type(PACK)
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    whole = rows.where(F.col(conv_id).isNotNull()).groupBy(F.col(conv_id).cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    whole = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    ordered = whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select("conv_id", "turns")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number, now = text_encoder(file).encode, TaskContext.get().partitionId() << 33, Pack()
        for batch in batches:
            for conversation, turns in zip(batch["conv_id"].to_pylist(), batch["turns"]):
                if now.conversations and (len(now.ids) >= PACK_TOKENS or len(now.conversations) >= PACK_CONVERSATIONS):
                    yield pa.RecordBatch.from_pylist([now.row(number)], schema)
                    number, now = number + 1, Pack()
                now.add(conversation, [(t["role"], t["text"]) for t in turns.as_py()], encode)
        if now.conversations:
            yield pa.RecordBatch.from_pylist([now.row(number)], schema)

    return ordered.mapInArrow(pack, PACK)


def read_packs(packs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The conversations of packs, from their tokens alone: formatted text, turns, and text under the loss mask."""
    file, schema = read_tokenizer(tokenizer_path), arrow_type(READ)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = token_bytes(file).to_pylist()

        def decoded(ids) -> str:
            return b"".join(map(words.__getitem__, ids)).decode(errors="replace")

        for batch in batches:
            for row in batch.select(["token_ids", "loss", "turns", "conversations"]).to_pylist():
                ids, loss, found = row["token_ids"], row["loss"], []
                for turn in row["turns"]:
                    span = range(turn["start"], turn["end"])
                    learned = escaped_marks.sub(r"\1\2\3", decoded(ids[i] for i in span if loss[i]))
                    found.append((turn["before"], decoded(ids[i] for i in span), learned))
                rows = []
                for conversation in row["conversations"]:
                    at, path = conversation["turn"], []
                    while at >= 0:
                        path.append(found[at])
                        at = found[at][0]
                    texts = [text for _, text, _ in reversed(path)]
                    turns = [dict(zip(("role", "text"), read_turn(text))) for text in texts]
                    rows.append({"conv_id": conversation["conv_id"], "formatted": "".join(texts), "turns": turns,
                                 "loss_text": "".join(learned for *_, learned in reversed(path))})
                yield pa.RecordBatch.from_pylist(rows, schema)

    return packs.mapInArrow(read, READ)
