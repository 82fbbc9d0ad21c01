"""Removal of passages that an earlier document already has.

A word is removed if it lies in a window of ``WINDOW`` words whose sequence
also starts in a document with a smaller id.

1. Every window names one short phrase inside it, its anchor: the one of
   least hash.  Equal windows have equal anchors, so only windows whose
   anchor stands in several documents can recur.
2. Around those anchors, passages are cut out: runs of windows with one
   anchor.  Equal passages are counted once, with their first document, which
   keeps a passage that a third of all documents share as small as any other.
3. Passages are dealt into shards by anchor.  Each shard confirms its
   recurring windows, compiles them into an Aho-Corasick automaton over word
   numbers, and streams all its passages through it to find every occurrence.
   An anchor with more passages than a shard should hold is not dealt to one:
   its windows are grouped by their digests, over as many tasks as they need.
4. The places found go back to the documents by id.
"""

from __future__ import annotations

from collections.abc import Callable

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from reviewsight.llm.hashing import window_hashes, word_hashes
from reviewsight.llm.storage import Scratch, stored
from reviewsight.llm.texts import text_function, word_bytes

WINDOW = 13
ANCHOR_WORDS = 5
SHARD_PASSAGES = 4_000


def window_anchors(words: list[bytes]) -> np.ndarray:
    """The anchor of each window in order, as a hash."""
    phrases = window_hashes(word_hashes(words), ANCHOR_WORDS)
    span = WINDOW - ANCHOR_WORDS + 1
    if len(phrases) < span:
        return phrases[:0]
    least = phrases[: len(phrases) - span + 1].copy()
    for shift in range(1, span):
        np.minimum(least, phrases[shift : len(phrases) - span + 1 + shift], out=least)
    return least.view(np.int64)


def anchors(text: str | None) -> np.ndarray:
    """The distinct anchors of a text."""
    return np.unique(window_anchors(word_bytes(text)))


def passages(value: dict) -> list[tuple]:
    """``(anchor, start, passage)`` for each run of windows whose anchor is in ``value["shared"]``."""
    words = word_bytes(value["text"])
    named = window_anchors(words)
    cuts = np.flatnonzero(np.diff(named)) + 1
    starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(named)]])
    kept = np.isin(named[starts], value["shared"])
    return [
        (int(named[a]), int(a), b" ".join(words[a : b + WINDOW - 1]).decode())
        for a, b in zip(starts[kept].tolist(), ends[kept].tolist())
    ]


def recurring_patterns(shard: pd.DataFrame, texts: list[tuple]) -> dict[tuple, int]:
    """Word sequences found in several documents, with the first of them.

    If all documents with an anchor have the same passage around it, the
    passage recurs as a whole.  Else each of its windows is looked at.
    """
    alone = ~shard.anchor.duplicated(keep=False)
    patterns, seen = {}, {}
    for words, doc, documents, whole in zip(texts, shard["first"].tolist(), shard.documents.tolist(), alone.tolist()):
        if whole:
            if documents > 1:
                patterns[words] = doc
            continue
        for window in {words[i : i + WINDOW] for i in range(len(words) - WINDOW + 1)}:
            first = min(doc, seen.get(window, doc))
            if documents > 1 or window in seen:
                patterns[window] = first
            seen[window] = first
    return patterns


def locate(shard: pd.DataFrame) -> pd.DataFrame:
    """For each passage of a shard, where recurring sequences lie and the first document of each."""
    numbers: dict[str, int] = {}
    texts = [tuple([numbers.setdefault(w, len(numbers)) for w in text.split(" ")]) for text in shard.passage]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for words, first in recurring_patterns(shard, texts).items():
        automaton.add_word(words, (len(words), first))
    rows, at, length, first = [], [], [], []
    if len(automaton):
        automaton.make_automaton()
        for row, words in enumerate(texts):
            for end, (size, doc) in automaton.iter(words):
                rows.append(row)
                at.append(end - size + 1)
                length.append(size)
                first.append(doc)
    found = shard[["anchor", "digest"]].iloc[rows]
    return found.assign(at=np.array(at, int), length=np.array(length, int), first=np.array(first, int))


def window_digests(passage: str) -> list[bytes]:
    """A digest of each window of a passage, in order."""
    words = word_bytes(passage)
    return [xxh3_128_digest(b" ".join(words[i : i + WINDOW])) for i in range(len(words) - WINDOW + 1)]


def kept_words(value: dict) -> tuple[int, int, str]:
    """Number of words, number removed, and the words left, for windows starting at ``value["starts"]``."""
    words = word_bytes(value["text"])
    starts = np.array(value["starts"] or [], dtype=np.int64)
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + WINDOW, minlength=len(words) + 1)
    covered = np.cumsum(edges)[: len(words)] > 0
    left = [w for w, gone in zip(words, covered.tolist()) if not gone] if len(starts) else words
    return len(words), len(words) - len(left), b" ".join(left).decode()


def on_text_and(name: str, kind: str, function: Callable, returns: str) -> Column:
    """``function`` of a struct of the text column and one array column."""
    return text_function(lambda: function, returns)(F.struct("text", F.col(name).cast(kind).alias(name)))


def shared_anchors(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``shared``, those of its anchors that other documents have too."""
    find = text_function(lambda: anchors, "array<long>")
    with Scratch(docs.sparkSession, "phrases-anchors") as scratch:
        named = scratch.keep(docs.select("doc_id", F.explode(find(F.col("text"))).alias("anchor")))
        shared = scratch.keep(named.groupBy("anchor").count().where("count > 1").select("anchor"))
        of_document = named.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("shared"))
        return stored(of_document, "phrases-shared")


def locate_crowded(different: DataFrame, scratch: Scratch) -> DataFrame:
    """What ``locate`` finds, for anchors with any number of passages."""
    digests = text_function(lambda: window_digests, "array<binary>")
    windows = scratch.keep(
        different.select("anchor", "digest", "first", "documents", F.posexplode(digests(F.col("passage"))).alias("at", "window"))
    )
    recurring = windows.groupBy("window").agg(F.min("first").alias("first"), F.sum("documents").alias("documents"))
    recurring = scratch.keep(recurring.where("documents > 1").select("window", "first"))
    return (
        windows.select("anchor", "digest", "at", "window")
        .join(recurring, "window")
        .select("anchor", "digest", "at", F.lit(WINDOW).alias("length"), "first")
    )


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``starts``, the windows of a document that an earlier one has too."""
    cut = on_text_and("shared", "array<long>", passages, "array<struct<anchor long, start int, passage string>>")
    with Scratch(docs.sparkSession, "phrases-passages") as scratch:
        found = docs.select("doc_id", "text").join(shared_anchors(docs), "doc_id")
        cut_out = scratch.keep(found.select("doc_id", F.inline(cut)).withColumn("digest", F.xxhash64("passage")))
        different = scratch.keep(
            cut_out.groupBy("anchor", "digest", "passage").agg(
                F.min("doc_id").alias("first"), F.count("*").alias("documents")
            )
        )
        shards = max(different.count() // SHARD_PASSAGES, 1)
        crowded = scratch.keep(
            different.groupBy("anchor").count().where(F.col("count") > SHARD_PASSAGES).select("anchor")
        )
        places = (
            different.join(crowded, "anchor", "left_anti")
            .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
            .applyInPandas(locate, "anchor long, digest long, at int, length int, first long")
        )
        if not crowded.isEmpty():
            places = places.union(locate_crowded(different.join(crowded, "anchor", "left_semi"), scratch))
        places = scratch.keep(places)
        at = F.col("start") + F.col("at")
        repeated = (
            cut_out.select("doc_id", "anchor", "start", "digest")
            .join(places, ["anchor", "digest"])
            .where("first < doc_id")
            .select("doc_id", F.sequence(at, at + F.col("length") - WINDOW).alias("starts"))
        )
        return stored(
            repeated.groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts")), "phrases-repeated"
        )


def without_repeated_phrases(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left joined by single spaces.

    Null texts have no words.  Rows that share an id count as one document.
    """
    marked = docs.select("doc_id", "text").join(repeated_windows(docs), "doc_id", "left")
    result = on_text_and("starts", "array<long>", kept_words, "n_words long, n_removed long, kept string")
    return marked.select("doc_id", result.alias("result")).select("doc_id", "result.*")
