"""Phrases whose words stand together more often than their parts would suggest.

Phrases are mined as relations, one length after the other.  The occurrence
relation of a length says which phrase starts at which place; it is stored
in blocks of whole texts, sorted by piece and position.  Each length takes
three steps:

1. the relation is joined with itself where a phrase starts one word after
   another one in the same piece, which gives phrases one word longer;
2. equal phrases are counted over all blocks, and rare ones are dropped;
3. the frequent phrases go back to their blocks, so that the next length
   grows from these only.

Neighbours lie next to each other in a sorted relation, so the join of step 1
is a single pass over two shifted arrays.  Most phrases of a block are found
only once or twice there, so steps 2 and 3 would move nearly a row per word.
Instead a block deals its phrases to parts by a hash, and one row holds all
phrases that a block has in a part.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reviewsight.llm.storage import Scratch, dealt_by_block, stored

#: Characters that end a piece; no phrase crosses them.
PIECE_ENDS = b".,;:!?\n\v\f\r"
END = b"."
_one_end = bytes.maketrans(PIECE_ENDS, END * len(PIECE_ENDS))

#: Words in a block; only a longer text makes a larger block.
BLOCK_WORDS = 400_000

#: Bytes of text for each part that phrases are dealt to; one task counts a part at a time.
PART_BYTES = 5_000_000

#: What tells phrases apart: a word with its language, or the two phrases that a longer one is made of.
WORD = {"word": pa.string()}
LONGER = {"first": pa.int64(), "second": pa.int64()}


def relation_of(key: dict[str, pa.DataType]) -> pa.Schema:
    """The phrases that a block has in one part, numbered from ``number``.

    The first row of a block also has the number of the phrase that starts at
    each place, -1 where none does.  Values are packed, see ``packed``.
    """
    numbers = {"block": pa.int64(), "part": pa.int64(), "number": pa.int64()}
    return pa.schema(numbers | dict.fromkeys(["starts", *key, "n"], pa.binary()))


def frequent_of(key: dict[str, pa.DataType]) -> pa.Schema:
    """The ids of a block's phrases in one part, -1 for rare ones; one row of each part lists its frequent phrases."""
    phrase = pa.struct({"id": pa.int64(), **key, "f": pa.int64()})
    return pa.schema({"block": pa.int64(), "number": pa.int64(), "ids": pa.binary(), "frequent": pa.list_(phrase)})


def packed(values: np.ndarray | list[bytes]) -> bytes:
    """Numbers as they lie in memory, words by line; Spark moves both as one value."""
    return values.tobytes() if isinstance(values, np.ndarray) else b"\n".join(values)


class Numbers(dict):
    """Numbers the words of a language in the order of their first occurrence.

    A word is kept with its language in hexadecimal digits.  The empty word
    stands for all words of the language.
    """

    def __init__(self, words: list[bytes], lang: str) -> None:
        super().__init__({END: -1})
        self.words, self.lang = words, b" " + lang.encode().hex().encode()
        self.every = self[b""]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word + self.lang)
        return number


def word_blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as numbers of words, -1 between pieces, with the words and their counts."""
    numbers = count(TaskContext.get().partitionId() << 33)
    words, known, starts = [], {}, array("i")

    def block() -> pa.RecordBatch:
        places = np.frombuffer(starts, np.int32)
        n = np.bincount(places[places >= 0], minlength=len(words))
        for lang in known.values():
            own = np.fromiter(lang.values(), np.int64)
            n[lang.every] = n[own[own >= 0]].sum()
        part = np.fromiter(map(crc32, words), np.int64) % parts
        return dealt(WORD, next(numbers), places, part, lambda order: [[words[i] for i in order]], n)

    for batch in batches:
        for i in range(batch.num_rows):
            lang, text = batch["lang"][i].as_py(), batch["text"][i].as_py()
            if text:
                found = text.encode().lower().translate(_one_end).replace(END, b" . ").split()
                if lang not in known:
                    known[lang] = Numbers(words, lang)
                starts.extend(map(known[lang].__getitem__, found))
                starts.append(-1)
            if len(starts) >= BLOCK_WORDS:
                yield block()
                words, known, starts = [], {}, array("i")
    if words:
        yield block()


def dealt(
    key: dict[str, pa.DataType], block: int, starts: np.ndarray, part: np.ndarray, keys: Callable, n: np.ndarray
) -> pa.RecordBatch:
    """The rows of a block, whose phrases are numbered anew, part by part.

    ``keys(order)`` gives the columns of ``key`` in the new order.
    """
    order = np.argsort(part, kind="stable")
    renumbered = np.full(len(order) + 1, -1, np.int32)
    renumbered[order] = np.arange(len(order))
    parts, first = np.unique(part[order], return_index=True)
    columns = [
        [packed(values[start:end]) for start, end in zip(first, [*first[1:], len(order)])]
        for values in (*keys(order), n[order].astype(np.int32))
    ]
    places = [packed(renumbered[starts]), *[None] * (len(parts) - 1)][: len(parts)]
    return pa.RecordBatch.from_pydict(
        dict(zip(relation_of(key).names, [[block] * len(parts), parts, first, places, *columns])), relation_of(key)
    )


def lengthened(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Joins each block with itself by adjacent position, for phrases one word longer."""
    for batch in batches:
        for i in range(batch.num_rows):
            known = sorted(batch["known"][i].as_py(), key=lambda row: row["number"])
            # The last one is for places where no phrase starts.
            ids = np.frombuffer(b"".join([*(row["ids"] for row in known), packed(np.array([-1]))]), np.int64)
            starts = np.frombuffer(batch["starts"][i].as_py(), np.int32)
            frequent = ids[starts] >= 0
            both = np.flatnonzero(frequent[:-1] & frequent[1:])
            pairs, places, n = np.unique(
                starts[both].astype(np.int64) * len(ids) + starts[both + 1], return_inverse=True, return_counts=True
            )
            longer = np.full(len(starts), -1)
            longer[both] = places
            # One gap between two phrases is as good as many.
            longer = longer[(longer >= 0) | (np.roll(longer, 1) >= 0)]
            first, second = ids[pairs // len(ids)], ids[pairs % len(ids)]
            part = (first * 0x9E3779B1 + second * 0x85EBCA77 >> 15) % parts
            yield dealt(LONGER, batch["block"][i].as_py(), longer, part, lambda order: [first[order], second[order]], n)


def counting(key: dict[str, pa.DataType], least: int, parts: int) -> Callable[[pa.Table], pa.Table]:
    """A function that counts the phrases of one part over all blocks and gives the frequent ones an id."""
    schema = frequent_of(key)
    phrase = schema.field("frequent").type.value_type

    def unpacked(values: list[bytes], kind: pa.DataType) -> np.ndarray | list[bytes]:
        return b"\n".join(values).split(b"\n") if kind == pa.string() else np.frombuffer(b"".join(values), kind.to_pandas_dtype())

    def counted(table: pa.Table) -> pa.Table:
        kinds = key | {"n": pa.int32()}
        phrases = pd.DataFrame({name: unpacked(table[name].to_pylist(), kind) for name, kind in kinds.items()})
        equal = phrases.groupby([*key], sort=False)
        phrases["f"] = equal["n"].transform("sum").astype(np.int64)
        phrases["id"] = (equal.ngroup() * parts + table["part"][0].as_py()).where(phrases["f"] >= least, -1)
        ids = phrases["id"].to_numpy(np.int64)
        ends = np.cumsum([len(n) // 4 for n in table["n"].to_pylist()])
        frequent = phrases[ids >= 0].drop_duplicates("id")
        listed = pa.StructArray.from_arrays([pa.array(frequent[f.name]).cast(f.type) for f in phrase], fields=list(phrase))
        columns = [
            table["block"],
            table["number"],
            pa.array([packed(ids[start:end]) for start, end in zip([0, *ends], ends)], pa.binary()),
            pa.ListArray.from_arrays([0, *[len(listed)] * len(ends)], listed).cast(pa.list_(phrase)),
        ]
        return pa.table(columns, schema=schema)

    return counted


def frequent_phrases(docs: DataFrame, least: int, longest: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``words`` and ``f`` of all phrases found ``least`` times; ``lang`` and ``n``, the number of words.

    Languages with fewer than ``least`` words have no such phrase and no number.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    used = Scratch(docs.sparkSession, "collocation-words")
    relation = used.keep(texts.mapInArrow(partial(word_blocks, parts=parts), from_arrow_schema(relation_of(WORD))))
    lengths = []
    for size in range(1, longest + 1):
        key = WORD if size == 1 else LONGER
        longer = Scratch(docs.sparkSession, "collocation-phrases")
        with used:
            phrases = relation.select("block", "part", "number", *key, "n").groupBy("part")
            known = used.keep(phrases.applyInArrow(counting(key, least, parts), from_arrow_schema(frequent_of(key))))
            frequent = known.select(F.inline("frequent"))
            if size == 1:
                lang = F.decode(F.unhex(F.substring_index("word", " ", -1)), "UTF-8").alias("lang")
                words = scratch.keep(frequent.select("id", lang, F.substring_index("word", " ", 1).alias("word"), "f"))
                totals = words.where("word = ''").select("lang", F.col("f").alias("n"))
                lengths.append(words.where("word != ''").select("id", "lang", F.array("word").alias("words"), "f"))
            else:
                left = lengths[-1].select(F.col("id").alias("first"), "lang", F.col("words").alias("start"))
                right = lengths[-1].select(F.col("id").alias("second"), F.element_at("words", -1).alias("last"))
                named = frequent.join(left, "first").join(right, "second")
                lengths.append(scratch.keep(named.select("id", "lang", F.concat("start", F.array("last")).alias("words"), "f")))
            if size < longest:
                places = relation.where(F.col("starts").isNotNull()).select("block", "starts")
                places, known = dealt_by_block(places.count(), places, known.select("block", "number", "ids"))
                known = known.groupBy("block").agg(F.collect_list(F.struct("number", "ids")).alias("known"))
                grown = places.join(known, "block").mapInArrow(partial(lengthened, parts=parts), from_arrow_schema(relation_of(LONGER)))
                relation = longer.keep(grown)
        used = longer
    every = lengths[0]
    for longer in lengths[1:]:
        every = every.union(longer)
    return every.select("lang", "words", "f"), totals


def written(words: Column) -> Column:
    return F.array_join(words, " ")


def scored(phrases: DataFrame) -> DataFrame:
    """Phrases of two or more words with the cut of lowest score.

    A cut into two parts found ``l`` and ``r`` times scores
    ``floor(1000000 * f * f / (l * r))``; ties go to the shortest first part.
    """
    longer = phrases.where(F.size("words") > 1)
    cuts = longer.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.withColumns(
        {
            "left": written(F.slice("words", 1, F.col("cut"))),
            "right": written(F.slice("words", F.col("cut") + 1, F.size("words"))),
        }
    )
    parts = phrases.select("lang", written(F.col("words")).alias("part"), "f")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("part").alias(side), F.col("f").alias(name)), ["lang", side])
    # Decimals of 38 digits hold the products of counts up to 10 ** 15.
    score = F.expr("1000000BD * cast(f as decimal(15)) * cast(f as decimal(15)) div (cast(l as decimal(15)) * cast(r as decimal(15)))")
    best = F.min(F.struct(score.cast("long").alias("score"), "cut", "l", "r")).alias("best")
    return cuts.groupBy("lang", "words", "f").agg(best).select("lang", "words", "f", "best.score", "best.l", "best.r")


def inner_phrases(phrases: DataFrame) -> DataFrame:
    """``lang``, ``words`` and ``within``, how often the most frequent longer phrase around ``words`` is found."""
    size = F.size("words")
    shorter = phrases.where(size > 2).select("lang", "words", "f", F.explode(F.sequence(F.lit(2), size - 1)).alias("size"))
    places = shorter.select("*", F.explode(F.sequence(F.lit(1), size - F.col("size") + 1)).alias("place"))
    inner = F.slice("words", F.col("place"), F.col("size")).alias("words")
    return places.select("lang", inner, "f").groupBy("lang", "words").agg(F.max("f").alias("within"))


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2_000) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    ``docs`` has ``lang`` and ``text``; a null language is ``und``, texts that
    are null or empty have no words, and repeated rows count as often as they
    come.  A-Z count as lower case.  Phrases have 2 to ``longest`` words within
    one piece of a text and are found at least ``least`` times.  A phrase that
    mostly occurs inside one longer phrase is left out.

    Gives ``lang``, ``rank`` from 1, ``phrase``, ``a`` (its occurrences), ``l``
    and ``r`` (those of the two parts at its weakest cut), ``n`` (words of the
    language) and ``score``, see ``scored``.
    """
    with Scratch(docs.sparkSession, "collocations") as scratch:
        phrases, totals = frequent_phrases(docs, least, longest, scratch)
        candidates = scored(phrases).join(inner_phrases(phrases), ["lang", "words"], "left")
        own = candidates.where(F.coalesce(2 * F.col("within") < F.col("f"), F.lit(True))).withColumn("phrase", written(F.col("words")))
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("f"), "phrase")
        best = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        found = best.join(totals, "lang").select(
            "lang", F.col("rank").cast("long"), "phrase", F.col("f").alias("a"), "l", "r", "n", "score"
        )
        return stored(found, "collocations")
