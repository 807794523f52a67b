"""Byte-pair encoding and decoding of whole texts.

The vocabulary is a published ``tokenizers`` JSON file of the word kind: text
is normalised and split into pieces, every piece ends in a symbol that carries
the word-end suffix, and there is no decoder step.

Encoding rests on two properties of byte-pair merges. The tokens of a word
without its last token are the encoding of the shorter word, so one state per
prefix, its last token, describes the whole encoding. And a row of tokens is an
encoding exactly when each neighbouring pair is one. The distinct pieces of a
batch therefore form a trie whose nodes hold last tokens, and walking it depth
first computes every shared prefix once. Sorted pieces are that walk: only the
states of the current path are kept.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: What a worker remembers between batches, for speed only.
REMEMBERED_PIECES = 300_000
REMEMBERED_PAIRS = 500_000

#: Lower-case text of ASCII and Latin letters needs no composing, and every Unicode version agrees on its characters.
LATIN_TEXT = re.compile(r"[\n -~\u00a1-\u024f]*")

#: The pieces of lower-case Latin text by the vocabulary's own split pattern, its character classes written out.
LETTER, NUMBER = "a-zªµº\u00df-\u00f6\u00f8-\u024f", "0-9²³¹¼½¾"
LATIN_PIECE = re.compile(f"[{LETTER}]+|'(?:[stmd]|re|ve|ll)|[{NUMBER}]|[^\\s{LETTER}{NUMBER}]+")
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: The character that stands for each byte: itself where printable, else the next one from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_SYMBOLS = {b: 0x100 + n for n, b in enumerate(b for b in range(0x100) if b not in PRINTABLE)}


class WordVocabulary:
    """A word-kind byte-pair vocabulary with its text preparation."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not self.suffix or spec["decoder"] or spec["post_processor"]:
            raise ValueError("the file is not a byte-pair vocabulary with a word-end suffix and plain decoding")
        merges = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.rank = {pair: rank for rank, pair in enumerate(merges)}
        if spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] != SPLIT_PATTERN:
            raise ValueError("the vocabulary splits text by another pattern")
        self.id_of = model["vocab"]
        self.special = special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        # Ids of the tokens inside and at the end of a piece. Every ending of a token is a key, None if no token itself.
        self.inside: dict[str, int | None] = {}
        self.last: dict[str, int | None] = {}
        for token in self.id_of:
            known, body = (self.last, token[:-len(self.suffix)]) if token.endswith(self.suffix) else (self.inside, token)
            for at in range(len(body)):
                known.setdefault(body[at:], None)
            known[body] = self.id_of[token]
        self.token_of = {i: token for token, i in self.id_of.items()}
        spec["model"] = {"type": "BPE", "vocab": {}, "merges": []}
        self.prepare = Tokenizer.from_str(json.dumps(spec | {"added_tokens": []}))
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, bytes] = {t: i.to_bytes(4, "little") for t, i in special.items()}

    def symbols(self, token: str) -> list[str]:
        if token.endswith(self.suffix):
            body = token[: -len(self.suffix)]
            return [*body[:-1], body[-1] + self.suffix]
        return list(token)

    def merged(self, symbols: list[str]) -> list[str]:
        """Apply the merges by rank, leftmost first: the definition of the encoding."""
        while len(symbols) > 1:
            ranks = [self.rank.get(pair, len(self.rank)) for pair in zip(symbols, symbols[1:])]
            best = min(ranks)
            if best == len(self.rank):
                break
            at = ranks.index(best)
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2:]]
        return symbols

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the merges leave these two tokens, side by side, as they are."""
        known = self.pairs.get(left << 32 | right)
        if known is None:
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            tokens = [self.token_of[left], self.token_of[right]]
            known = self.merged([symbol for token in tokens for symbol in self.symbols(token)]) == tokens
            self.pairs[left << 32 | right] = known
        return known

    def last_token(self, piece: str, end: int, path: list[tuple[int, int]], ids: dict[str, int | None]) -> tuple[int, int]:
        """Start and id of the last token of ``piece[:end]``, given the states of its shorter prefixes."""
        for start in range(end - 1, -1, -1):
            token = ids.get(piece[start:end], -1)
            if token == -1:
                break
            if token is not None and (start == 0 or self.stay_apart(path[start - 1][1], token)):
                return start, token
        raise ValueError(f"no token ends {piece[:end]!r}")

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Packed ids of distinct pieces, given as one character per byte, from one depth-first walk of their trie."""
        found: dict[str, bytes] = {}
        path: list[tuple[int, int]] = []
        before = ""
        for piece in sorted(pieces):
            shared = 0
            for a, b in zip(piece, before):
                if a != b:
                    break
                shared += 1
            del path[shared:]
            for end in range(len(path) + 1, len(piece)):
                path.append(self.last_token(piece, end, path, self.inside))
            start, token = self.last_token(piece, len(piece), path, self.last)
            ids = [token]
            while start:
                start, token = path[start - 1]
                ids.append(token)
            found[piece] = struct.pack(f"<{len(ids)}I", *reversed(ids))
            before = piece
        return found

    def split(self, text: str) -> list[str]:
        """Pieces of a text, with the special tokens that it spells out as pieces of their own."""
        lower = text.lower()
        if LATIN_TEXT.fullmatch(lower) and not any(t in text for t in self.special):
            return LATIN_PIECE.findall(lower)
        out: list[str] = []
        for part in self.special_pattern.split(text) if self.special else [text]:
            if part in self.special:
                out.append(part)
            elif part:
                plain = self.prepare.normalizer.normalize_str(part)
                out += [plain[a:b] for _, (a, b) in self.prepare.pre_tokenizer.pre_tokenize_str(plain)]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit token ids of every text."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {t: self.known[t] for t in self.special}
        rows = [self.split(text) for text in texts]
        new = {p.encode().decode("latin-1").translate(BYTE_SYMBOLS): p for p in set().union(*rows) - self.known.keys()}
        self.known.update((new[symbols], ids) for symbols, ids in self.encode_pieces(new).items())
        return [b"".join(map(self.known.__getitem__, row)) for row in rows]


@lru_cache(maxsize=2)
def vocabulary(tokenizer_json: str) -> WordVocabulary:
    return WordVocabulary(tokenizer_json)


@lru_cache(maxsize=2)
def token_texts(tokenizer_json: str) -> np.ndarray:
    """The text of every token, by id."""
    spec = json.loads(tokenizer_json)
    tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return np.array([tokens.get(i, "") for i in range(max(tokens) + 1)], dtype=object)


def bounded(texts: pd.Series, characters: int = 1_000_000) -> Iterator[list]:
    """Runs of values that hold about so many characters, so that memory follows no batch of long texts."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= characters:
            yield run
            run, size = [], 0
    yield run


def encode(df: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of ``text`` as packed little-endian unsigned 32-bit integers.

    ``tokenizer_json`` is the content of the vocabulary file. NULL counts as
    empty text, which has no ids; special tokens that a text spells out become
    their ids. Each task encodes its own rows, so nothing is shuffled.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = vocabulary(shared.value)
        for batch in batches:
            yield pd.Series([row for run in bounded(batch) for row in words.encode(run)], dtype=object)

    return df.withColumn(ids, encoded(F.coalesce(F.col(text), F.lit(""))))


def decode(df: DataFrame, tokenizer_json: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of packed token ids: the tokens joined by spaces, special ones included. NULL has no tokens."""
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        texts = token_texts(shared.value)
        for batch in batches:
            yield pd.Series([" ".join(texts[np.frombuffer(row, dtype="<u4")]) for row in batch], dtype=object)

    return df.withColumn(text, decoded(F.coalesce(F.col(ids), F.lit(b""))))


def token_count(ids: Column) -> Column:
    """Number of tokens in a column of packed ids."""
    return (F.octet_length(ids) / 4).cast("long")
