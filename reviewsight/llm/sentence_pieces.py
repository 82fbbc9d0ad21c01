"""SentencePiece token ids of texts, and decoding back into text.

A vocabulary marks spaces, and its pieces hold a mark only at their start.  No
merge can then cross from one marked word into the next, so the ids of a text
are those of its marked words, one after the other.  Each distinct word is
segmented once and kept in a table; a text looks its words up and joins their
ids by position.  Texts come from a limited stock of words, so most of the
work is the look-up.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reviewsight.llm.texts import slice_function, text_function

#: The character that stands for a space in a piece; in a text it counts as a space.
MARK = "▁"

#: Bound of the table of words in each Python worker; a full table starts over.
TABLE_BYTES, ENTRY_BYTES = 96 << 20, 200


class WordTable:
    """Encodes and decodes texts with one vocabulary, remembering the ids of marked words."""

    def __init__(self, model: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        crossing = any(MARK in piece.lstrip(MARK) for piece in pieces)
        # A vocabulary with pieces across words leaves only whole texts to look up.
        self.marked_words = re.compile(".+" if crossing else " +[^ ]*", re.DOTALL).findall
        self.ids: dict[str, bytes] = {}
        self.size = 0

    def segment(self, words: set[str]) -> None:
        """Adds words that start with a space to the table.

        The library puts a space before every text but an empty one, so it
        gets the words without their first space.
        """
        self.size += sum(map(len, words)) + ENTRY_BYTES * len(words)
        for word, ids in zip(words, self.model.encode([word[1:] for word in words], num_threads=1)):
            self.ids[word] = array("i", ids).tobytes()
        if " " in words:
            self.ids[" "] = array("i", [self.model.piece_to_id(MARK)]).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts; none for null and empty ones."""
        if self.size > TABLE_BYTES:
            self.ids, self.size = {}, 0
        found = [self.marked_words(" " + text.replace(MARK, " ")) if text else [] for text in texts]
        if new := set().union(*found).difference(self.ids):
            self.segment(new)
        return [np.frombuffer(b"".join(map(self.ids.__getitem__, words)), np.int32) for words in found]

    def decode(self, ids: list[int] | None) -> str:
        """The text of ``ids``, without the space that encoding put in front."""
        return self.model.decode(ids) if ids else ""


@lru_cache(maxsize=2)
def word_table(model: bytes) -> WordTable:
    """The table of a vocabulary, built once per Python worker."""
    return WordTable(model)


def codec(spark: SparkSession, model_path: str) -> tuple:
    """``(encode, decode)`` column functions for the SentencePiece model in a local file.

    ``encode(text)`` gives an array of token ids, empty for null and empty
    texts; ``decode(ids)`` gives the text back.  The file is read where the
    job starts, and its bytes, under a MB as a rule, are sent to the workers.
    """
    with open(model_path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())
    encode = slice_function(lambda: word_table(shared.value).encode, "array<int>")
    decode = text_function(lambda: word_table(shared.value).decode, "string")
    return encode, decode


def encode_documents(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``doc_id`` and the token ``ids`` of each row of ``docs``, repeated rows included."""
    encode, _ = codec(docs.sparkSession, model_path)
    return docs.select("doc_id", encode(F.col(text)).alias("ids"))


def id_list(ids: Column) -> Column:
    """Decimal ids joined by commas."""
    return F.array_join(ids.cast("array<string>"), ",")
