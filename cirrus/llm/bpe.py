"""Byte-level BPE encoding by longest tokens first, and decoding.

A piece of text has exactly one encoding in which all neighbouring tokens are compatible, and it is
the one that merging pairs in order of rank would give. It is found by taking the longest token
at each place, then shorter ones where that does not fit the token before, and by stepping
back from places that no token fits. No place is left twice, so long pieces take linear time.
"""

from __future__ import annotations

import functools
import json
import math
import os
import re
import struct
from collections.abc import Callable

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cirrus.llm.texts import held, text_function

# How byte-level vocabularies cut text before merging: contractions, words, numbers, signs, spaces.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# The same for text of ASCII characters only, which the standard library cuts faster.
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")

# Pieces and token pairs that a worker remembers at least, and the longest piece worth it.
CACHE_ENTRIES = 200_000
CACHED_LENGTH = 100
# Two token ids, the first times this, make one key. It is odd, so that the low bits, on which the
# speed of a dict depends, differ between pairs.
PAIR = (1 << 32) - 5


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Remembered(dict):
    """Results of a function by argument. When full, results not used since the last time go."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function, self.older = function, {}

    def __missing__(self, argument):
        result = self.older.get(argument)
        if result is None:
            result = self.function(argument)
        if isinstance(argument, int) or len(argument) < CACHED_LENGTH:
            if len(self) >= CACHE_ENTRIES:
                self.older = dict(self)
                self.clear()
            self[argument] = result
        return result


def token_bytes(data: dict) -> dict[int, bytes]:
    """The bytes that each token id of a tokenizer file stands for, special tokens included."""
    alphabet = byte_alphabet()
    spelled = {i: bytes(alphabet[c] for c in token) for token, i in data["model"]["vocab"].items() if all(c in alphabet for c in token)}
    return spelled | {t["id"]: t["content"].encode() for t in data["added_tokens"]}


class BytePairDecoder:
    """Decodes ids with the vocabulary and special tokens of a tokenizer file."""

    def __init__(self, definition: str):
        self.spelled = token_bytes(json.loads(definition))

    def decode(self, ids: bytes) -> str:
        """The text of the ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.spelled.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


class BytePairEncoder:
    """Encodes texts with the vocabulary, merges and special tokens of a tokenizer file."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        model = data["model"]
        self.spelled = token_bytes(data)
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = (model["vocab"][left], model["vocab"][right])
            self.rank[pair] = rank
            self.made.setdefault(model["vocab"][left + right], (rank, *pair))
        whole = [t for t in model["vocab"].values() if t in self.spelled and t not in self.special.values() and self._whole(t)]
        self.tokens = ahocorasick.Automaton()
        # The longest token in each beginning of a token, and in each token but its last byte.
        self.longest: dict[str, int] = {}
        self.shorter: dict[int, int | None] = {}
        for spelled, token in sorted((self.spelled[t].decode("latin-1"), t) for t in whole):
            self.tokens.add_word(spelled, token)
            found = None
            for end in range(1, len(spelled)):
                found = self.longest.setdefault(spelled[:end], found)
            self.shorter[token] = found
            self.longest[spelled] = token
        self.length = {t: len(self.spelled[t]) for t in whole}
        self.reach = max(self.length.values())
        self.cut = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.compatible = Remembered(lambda pair: self._apart(*divmod(pair, PAIR)))
        self.pieces = Remembered(self._encode_piece)

    def _apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Whether no merge joins the two tokens' bytes across their border before rank ``until``.

        Both tokens are taken apart again, latest merge first, which shows every pair that ever
        met at the border. Of equal ranks the merge further left comes first.
        """
        left_ends, right_ends = until, until - 1
        while True:
            rank = self.rank.get((left, right), math.inf)
            if rank < left_ends and rank <= right_ends:
                return False
            made_left, made_right = self.made.get(left), self.made.get(right)
            if made_left and (not made_right or made_left[0] > made_right[0]):
                left_ends, left = made_left[0], made_left[2]
            elif made_right:
                right_ends, right = made_right[0], made_right[1]
            else:
                return True

    def _whole(self, token: int) -> bool:
        """Whether merging this token's own bytes ends in the token."""
        if token not in self.made:
            return len(self.spelled[token]) == 1
        rank, left, right = self.made[token]
        return self._whole(left) and self._whole(right) and self._apart(left, right, rank)

    def _encode_piece(self, piece: str) -> bytes:
        data = piece if piece.isascii() else piece.encode().decode("latin-1")
        compatible, longest, length = self.compatible, self.longest, self.length
        prefix, reach, size = self.tokens.longest_prefix, self.reach, len(data)
        ids, at, dead = [], 0, set()
        token = longest[data[: prefix(data[:reach])]]
        while True:
            end = at + length[token]
            if end not in dead and (not ids or compatible[ids[-1] * PAIR + token]):
                ids.append(token)
                if end == size:
                    return struct.pack(f"<{len(ids)}I", *ids)
                at = end
                ahead = data[at : at + reach]
                token = longest[ahead[: prefix(ahead)]]
                continue
            token = self.shorter[token]
            if token is None:
                dead.add(at)
                token = ids.pop()
                at -= length[token]

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        if not self.special or not self.cut.search(text):
            return self._encode_plain(text)
        out, at = [], 0
        for match in self.cut.finditer(text):
            out += [self._encode_plain(text[at : match.start()]), np.array([self.special[match[0]]], dtype="<u4").tobytes()]
            at = match.end()
        return b"".join([*out, self._encode_plain(text[at:])])

    def _encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, (ASCII_PIECES if text.isascii() else PIECES).findall(text)))


def _encoder(definition: str) -> BytePairEncoder:
    return held(__name__, definition, lambda: BytePairEncoder(definition))


@functools.lru_cache(maxsize=1)
def _decoder(definition: str) -> BytePairDecoder:
    return BytePairDecoder(definition)


class BytePairCodec:
    """Column functions that encode texts to token ids and back.

    ``path`` is a tokenizer file in the JSON format of the ``tokenizers`` library; by default the
    50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names. The driver reads it once
    and the few hundred kilobytes go to the workers as a broadcast.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
            self.definition = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column | str) -> Column:
        """Token ids of the whole text as little-endian unsigned 32-bit integers; empty for null."""
        definition = self.definition
        return text_function("binary", lambda texts: pd.Series(list(map(_encoder(definition.value).encode, texts)), dtype=object))(text)

    def decode(self, ids: Column | str) -> Column:
        """The text that the ids of :meth:`encode` stand for."""
        definition = self.definition
        column = F.coalesce(F.col(ids) if isinstance(ids, str) else ids, F.lit(b""))

        @F.pandas_udf("string")
        def decoded(values: pd.Series) -> pd.Series:
            return pd.Series([_decoder(definition.value).decode(v) for v in values], dtype=object)

        return decoded(column)


def token_count(ids: Column | str) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
