"""Format conversations for training, with shared beginnings stored once.

Conversations that begin with the same turns form a prefix tree. The tree is written
depth first into sequences of tokens, each shared turn once. Every turn carries
its position in its own conversation and the stretches of the sequence it may attend
to, which are its ancestors. So each conversation is trained as if it stood alone.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskdesk.llm.common import materialise
from riskdesk.llm.tokens import loaded_tokenizer

MAX_TOKENS = 8192
START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)
_SEQUENCES = ("sequence_id long, ids array<int>, positions array<int>, "
              "turns array<struct<start: int, stop: int, sees: array<struct<start: int, stop: int>>>>, "
              "loss array<struct<start: int, stop: int>>, conversations array<struct<same: string, last_turn: int>>")


def escape(text: str) -> str:
    """A text in which ``<|`` never occurs: a backslash is put before the bar."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line without a bar."""
    return role.replace("\\", "\\\\").replace("\n", "\\n").replace("|", "\\p")


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: {"n": "\n", "p": "|"}.get(m[1], m[1]), role)


def whole_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conv_id: ``turns`` in order and ``same``, equal for equal conversations.

    Turns of equal number are ordered by role, then text. Null roles and texts are empty.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    said = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.groupBy("conv_id").agg(said.alias("turns")).select(
        "conv_id", "turns", F.sha2(F.to_json("turns"), 256).alias("same"))


class _Sequence:
    """A sequence being written: tokens, turns and the path of turns to the last one."""

    def __init__(self):
        self.ids, self.positions, self.turns, self.loss, self.conversations = [], [], [], [], []
        self.path: list[tuple[tuple[str, str], int]] = []
        self.size = 0

    def add(self, same: str, turns: list[tuple[str, str]], tokens) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            parent = self.turns[self.path[-1][1]] if self.path else None
            position = parent["position"] if parent else 0
            parts = [tokens(x) if x else b"" for x in (f"{START}{escape_role(role)}\n", escape(text), f"{END}\n")]
            sizes = [len(x) // 4 for x in parts]
            start, stop = self.size, self.size + sum(sizes)
            sees = list(parent["sees"]) if parent else []
            if sees and sees[-1]["stop"] == start:
                sees[-1] = {"start": sees[-1]["start"], "stop": stop}
            else:
                sees.append({"start": start, "stop": stop})
            self.ids += parts
            self.positions.append(np.arange(position, position + stop - start, dtype=np.int32))
            if role == TRAINED_ROLE:
                self.loss.append({"start": start + sizes[0], "stop": stop - sizes[2]})
            self.path.append(((role, text), len(self.turns)))
            self.turns.append({"start": start, "stop": stop, "sees": sees, "position": position + stop - start})
            self.size = stop
        self.conversations.append({"same": same, "last_turn": self.path[-1][1]})

    def row(self, number: int) -> dict:
        return {"sequence_id": number, "ids": np.frombuffer(b"".join(self.ids), "<u4").astype(np.int32),
                "positions": np.concatenate(self.positions),
                "turns": [{k: t[k] for k in ("start", "stop", "sees")} for t in self.turns],
                "loss": self.loss, "conversations": self.conversations}


def format_conversations(conversations: DataFrame, tokenizer_file: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Sequences of tokens for the distinct conversations among ``whole_conversations``.

    Each row has ids, positions, the stretch of each turn with the stretches it sees
    (its ancestors and itself), the stretches under the loss mask (texts of the
    assistant) and the last turn of each conversation. Roles and texts are escaped, so
    no text can end its turn.

    Conversations are dealt into ranges of their turns' hashes, in which those with a
    common beginning lie side by side. A first turn shared by very many conversations
    is thus spread over tasks. A sequence ends where the range does, or once it has
    ``max_tokens``; the next one repeats the beginning it needs. Only a conversation
    that is longer by itself gives a longer sequence.
    """
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    distinct = conversations.groupBy("same").agg(F.first("turns").alias("turns")).withColumn("path", path)
    ordered = distinct.repartitionByRange("path", "same").sortWithinPartitions("path", "same").select("same", "turns")
    schema = pa.schema([("sequence_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("positions", pa.list_(pa.int32())),
                        ("turns", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), (
                            "sees", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))]))),
                        ("loss", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                        ("conversations", pa.list_(pa.struct([("same", pa.string()), ("last_turn", pa.int32())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = loaded_tokenizer(tokenizer_file)
        number, open_ = TaskContext.get().partitionId() << 33, _Sequence()
        for batch in batches:
            for row in batch.to_pylist():
                if open_.size >= max_tokens:
                    yield pa.RecordBatch.from_pylist([open_.row(number)], schema)
                    number, open_ = number + 1, _Sequence()
                open_.add(row["same"], [(t["role"], t["text"]) for t in row["turns"]], tokens.encode)
        if open_.size:
            yield pa.RecordBatch.from_pylist([open_.row(number)], schema)

    return ordered.mapInArrow(run, _SEQUENCES)


def _turn_texts(ids: np.ndarray, turns: list[dict], loss: list[dict], decode) -> tuple[list[str], list[str]]:
    """What each turn of a sequence says, marks included, and its text under the loss mask."""
    starts = [t["start"] for t in turns]
    masked = {bisect_right(starts, x["start"]) - 1: x for x in loss}
    whole, trained = [], []
    for i, turn in enumerate(turns):
        mask = masked.get(i, {"start": turn["stop"], "stop": turn["stop"]})
        cuts = turn["start"], mask["start"], mask["stop"], turn["stop"]
        parts = [decode(ids[a:b].tolist()) if a < b else "" for a, b in pairwise(cuts)]
        whole.append("".join(parts))
        trained.append(unescape(parts[1]))
    return whole, trained


def read_conversations(sequences: DataFrame, tokenizer_file: str) -> DataFrame:
    """Read every conversation back from the tokens it sees; shared turns are decoded once.

    Returns same, n_turns, turns_sha256 (of role, line feed, text, line feed for each
    turn), loss_chars and loss_sha256 (of all text under the loss mask) and formatted_chars.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = loaded_tokenizer(tokenizer_file).decode
        for batch in batches:
            rows = batch.select(["turns", "loss", "conversations"]).to_pylist()
            for ids, row in zip(batch.column("ids"), rows):
                whole, trained = _turn_texts(ids.values.to_numpy(), row["turns"], row["loss"], decode)
                starts = [t["start"] for t in row["turns"]]
                out = []
                for conversation in row["conversations"]:
                    seen = [i for s in row["turns"][conversation["last_turn"]]["sees"]
                            for i in range(bisect_left(starts, s["start"]), bisect_left(starts, s["stop"]))]
                    text, learned = "".join(whole[i] for i in seen), "".join(trained[i] for i in seen)
                    turns = [(unescape_role(r), unescape(t)) for r, t in _TURN.findall(text)]
                    said = "".join(f"{r}\n{t}\n" for r, t in turns)
                    out.append({"same": conversation["same"], "n_turns": len(turns),
                                "turns_sha256": hashlib.sha256(said.encode()).hexdigest(), "loss_chars": len(learned),
                                "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(), "formatted_chars": len(text)})
                yield pa.RecordBatch.from_pylist(out)

    return sequences.select("ids", "turns", "loss", "conversations").mapInArrow(
        run, "same string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def formatted_digests(turns: DataFrame, tokenizer_file: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Format all conversations (conv_id, turn, role, text) and read each back from the
    result: conv_id and the columns of ``read_conversations``. Equal conversations are
    formatted once; rows without a conv_id form one conversation; an empty table gives an
    empty one."""
    conversations = materialise(whole_conversations(turns), "chat/conversations")
    sequences = materialise(format_conversations(conversations, tokenizer_file, max_tokens), "chat/sequences")
    return conversations.select("conv_id", "same").join(
        read_conversations(sequences, tokenizer_file), "same").drop("same")
