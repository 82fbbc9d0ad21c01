"""Byte-pair encoding of texts into token ids, and decoding back into tokens.

The vocabulary is a JSON file of the ``tokenizers`` format whose model is BPE
over byte symbols with an end-of-word suffix: texts are NFC-normalised and
lower-cased, white space separates words, and each word is merged on its own.

A word is held as one contiguous array of symbols with a second array of the
ranks of all adjacent pairs.  The lowest rank is looked up, its boundary is
deleted and the two neighbouring ranks are refreshed, until no pair can be
merged.  Words above ``SHORT`` symbols use a heap of pairs instead, so a text
without any white space takes n log n steps.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsight.llm.texts import text_function

SHORT = 96
CACHED_WORDS = 250_000
NONE = 1 << 62
ID_BITS = 32
ID_MASK = (1 << ID_BITS) - 1

#: Unicode white space, which separates words and is dropped.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Cache(dict):
    """Results of a function by argument, filled on demand; it starts over once it is full."""

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self.compute(key)
        if len(key) <= SHORT:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[key] = value
        return value


class WordEncoder:
    """Encodes and decodes texts, remembering chunks between white space and their words."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        model = spec["model"]
        ids = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*ids.items(), *self.special.items()]}
        symbols = byte_symbols()
        self.inner = [ids[s] for s in symbols]
        self.last = [ids[s + suffix] for s in symbols]
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges.setdefault(
                ids[left] << ID_BITS | ids[right], rank << ID_BITS | ids[left + right]
            )
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"]).findall
        self.chunks = regex.compile(f"[^{SPACE}]+").findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        self.by_chunk, self.by_word = Cache(self.encode_chunk), Cache(self.encode_word)

    def encode_chunk(self, chunk: str) -> bytes:
        """Packed ids of a text without white space."""
        packed = []
        for part in self.specials.split(chunk) if self.specials else [chunk]:
            if part in self.special:
                packed.append(array("I", [self.special[part]]).tobytes())
            elif part:
                # Lower-casing goes character by character, so a final capital sigma becomes a plain one.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                packed.extend(map(self.by_word.__getitem__, self.pieces(plain)))
        return b"".join(packed)

    def encode_word(self, word: str) -> bytes:
        return array("I", self.merge(word.encode())).tobytes()

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        parts = [*map(self.inner.__getitem__, word[:-1]), self.last[word[-1]]]
        if len(parts) > SHORT:
            return self.merge_long(parts)
        rank = self.merges.get
        ranks = [rank(a << ID_BITS | b, NONE) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) != NONE:
            i = ranks.index(best)
            parts[i] = best & ID_MASK
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] << ID_BITS | parts[i], NONE)
            if i < len(ranks):
                ranks[i] = rank(parts[i] << ID_BITS | parts[i + 1], NONE)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges for a long word, by a heap of pairs over a linked list of symbols."""
        rank, size = self.merges.get, len(parts)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        heap = [
            (best, i)
            for i in range(size - 1)
            if (best := rank(parts[i] << ID_BITS | parts[i + 1], NONE)) != NONE
        ]
        heapq.heapify(heap)
        while heap:
            best, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j >= size or rank(parts[i] << ID_BITS | parts[j], NONE) != best:
                continue
            parts[i], parts[j] = best & ID_MASK, -1
            after[i] = after[j]
            if after[j] < size:
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < size:
                    pair = rank(parts[left] << ID_BITS | parts[after[left]], NONE)
                    if pair != NONE:
                        heapq.heappush(heap, (pair, left))
        return [p for p in parts if p >= 0]

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers; none for null."""
        return b"".join(map(self.by_chunk.__getitem__, self.chunks(text))) if text else b""

    def decode(self, packed: bytes | None) -> str:
        """The tokens of packed ids, joined by spaces."""
        ids = array("I")
        ids.frombytes(packed or b"")
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> WordEncoder:
    """The encoder of a vocabulary, built once per Python worker."""
    return WordEncoder(vocabulary)


def codec(spark: SparkSession, vocabulary_path: str) -> tuple:
    """``(encode, decode)`` column functions for the vocabulary in a local file.

    ``encode(text)`` gives the token ids of a text column as binary, four
    little-endian bytes per id; null and empty texts have no ids.
    ``decode(ids)`` gives the tokens joined by spaces.  The file is read
    where the job starts and its text, a few MB, is sent to the workers.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    encode = text_function(lambda: encoder(shared.value).encode, "binary")
    decode = text_function(lambda: encoder(shared.value).decode, "string")
    return encode, decode


def token_count(ids: Column) -> Column:
    """Number of ids in a packed column."""
    return (F.octet_length(ids) / 4).cast("long")


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id``, ``source``, ``n_tokens`` and the packed ``ids`` of each row of ``docs``."""
    encode, _ = codec(docs.sparkSession, vocabulary_path)
    encoded = docs.select("doc_id", "source", encode(F.col("text")).alias("ids"))
    return encoded.select("doc_id", "source", token_count(F.col("ids")).alias("n_tokens"), "ids")
