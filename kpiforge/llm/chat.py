"""Chat formatting: conversations as packed training text that shares common beginnings.

Conversations that start with the same turns are branches of one prefix tree.
Each pack writes the turns of a part of that tree once, in depth-first order.
Every turn carries the position of its first character within its own
conversation, and the intervals of the pack that hold the turns before it: all
that its characters may attend to, besides the turn itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Control strings of this and other chat templates. Inside a text, a backslash follows their first character.
CONTROL = re.compile(r"([<\[])(\\*)(?=\|im_(?:start|sep|end)\|>|/?s>|/?INST\]|/?SYS>)")
ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\|im_(?:start|sep|end)\|>|/?s>|/?INST\]|/?SYS>)")
FORMATTED = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.S)

#: A pack is closed before it grows beyond these; one longer conversation gets a pack of its own.
PACK_CHARACTERS = 500_000
PACK_CONVERSATIONS = 5_000

SPAN = "struct<start: int, end: int>"
PACK = (f"text string, turns array<struct<start: int, end: int, parent: int, position: int, loss: {SPAN}, "
        f"attends: array<{SPAN}>>>, conversations array<struct<conv_id: bigint, turn: int>>")


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


class Pack:
    """Packed text under construction, and the path of turns to the last conversation in it."""

    def __init__(self) -> None:
        self.text: list[str] = []
        self.length = 0
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[str, str, int]] = []

    def add(self, conv_id: int, turns: list[tuple[str, str]], learned: str) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][:2] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            parent = self.path[-1][2] if self.path else -1
            above = self.turns[parent] if self.path else {"start": 0, "end": 0, "position": 0, "attends": []}
            attends = [*above["attends"]]
            if self.path:
                if attends and attends[-1]["end"] == above["start"]:
                    attends[-1] = {"start": attends[-1]["start"], "end": above["end"]}
                else:
                    attends.append({"start": above["start"], "end": above["end"]})
            head, body = f"{TURN}{escape(role)}{BODY}", escape(text)
            start, end = self.length, self.length + len(head) + len(body) + len(END)
            loss = {"start": start + len(head) if role == learned else end - len(END), "end": end - len(END)}
            self.text += [head, body, END]
            self.length = end
            self.path.append((role, text, len(self.turns)))
            self.turns.append({"start": start, "end": end, "parent": parent, "loss": loss, "attends": attends,
                               "position": above["position"] + above["end"] - above["start"]})
        self.conversations.append({"conv_id": conv_id, "turn": self.path[-1][2]})

    def row(self) -> pd.DataFrame:
        return pd.DataFrame({"text": ["".join(self.text)], "turns": [self.turns], "conversations": [self.conversations]})


def pack_conversations(df: DataFrame, learned: str = "assistant") -> DataFrame:
    """Pack the conversations of ``conv_id, turn, role, text`` rows; the loss covers the texts of role ``learned``.

    Turns are ordered by ``turn``, then role and text. A NULL role or text is
    empty, and a repeated row is a turn of its own. Rows of NULL ``conv_id``
    are one conversation. Conversations are sorted
    along the tree and cut into ranges of even size, also within a beginning or
    a whole conversation that very many share; each pack writes it once.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversations = (df.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
                     .select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"),
                             F.transform("turns", lambda t: F.xxhash64(t.role, t.text)).alias("path")))

    def packs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = Pack()
        for batch in batches:
            for row in batch.itertuples():
                turns = list(zip(row.roles, row.texts))
                if pack.conversations and (len(pack.conversations) >= PACK_CONVERSATIONS
                                           or pack.length + sum(len(t) for _, t in turns) > PACK_CHARACTERS):
                    yield pack.row()
                    pack = Pack()
                pack.add(None if row.conv_id is None else int(row.conv_id), turns, learned)
        if pack.conversations:
            yield pack.row()

    return (conversations.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
            .drop("path").withColumn("conv_id", F.col("conv_id").cast("string")).mapInPandas(packs, PACK))


def unpack_conversations(packs: DataFrame) -> DataFrame:
    """``conv_id, roles, texts, loss_text, formatted_chars`` of every packed conversation.

    A conversation is what its last turn attends to and that turn itself. Its
    loss text is what lies under the loss mask, unescaped.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pack in batch.itertuples():
                rows = []
                for conversation in pack.conversations:
                    at, loss = conversation["turn"], []
                    spans = [*pack.turns[at]["attends"], pack.turns[at]]
                    formatted = "".join(pack.text[s["start"]:s["end"]] for s in spans)
                    while at >= 0:
                        span = pack.turns[at]["loss"]
                        loss.append(unescape(pack.text[span["start"]:span["end"]]))
                        at = pack.turns[at]["parent"]
                    turns = [(unescape(role), unescape(text)) for role, text in FORMATTED.findall(formatted)]
                    rows.append((conversation["conv_id"], [r for r, _ in turns], [t for _, t in turns],
                                 "".join(reversed(loss)), len(formatted)))
                yield pd.DataFrame(rows, columns=["conv_id", "roles", "texts", "loss_text", "formatted_chars"])

    # Ids pass through pandas as text: beside a NULL, it would turn whole numbers into floating-point ones.
    named = F.transform("conversations", lambda own: F.struct(own["conv_id"].cast("string").alias("conv_id"), own["turn"].alias("turn")))
    found = packs.withColumn("conversations", named).mapInPandas(read, "conv_id string, roles array<string>, texts array<string>, loss_text string, formatted_chars long")
    return found.withColumn("conv_id", F.col("conv_id").cast("long"))


def conversation_digests(df: DataFrame) -> DataFrame:
    """Format conversations and return digests of what the packed text gives back for each."""
    turns = F.zip_with("roles", "texts", lambda role, text: F.concat(role, F.lit("\n"), text, F.lit("\n")))
    return unpack_conversations(pack_conversations(df)).select(
        "conv_id", F.size("roles").cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")
