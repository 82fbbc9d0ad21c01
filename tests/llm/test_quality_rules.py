"""Quality measures and verdicts against a plain restatement of what they count."""

from __future__ import annotations

import os
import re

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewsight.llm import queries, quality_rules

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def plain_measures(text: str | None) -> list:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [words[i : i + 3] for i in range(len(words) - 2)]
    covered = {i + j for i, window in enumerate(windows) if windows.count(window) > 1 for j in range(3)}
    lines = text.split("\n")
    repeated = [i for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i]]
    failed = len(words) < 50 or len(covered) > 0.5 * len(words)
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(repeated), len(covered), failed]


@given(st.text(st.sampled_from("ab#\n\t \x0b\x1c\x85\xa0é"), max_size=60))
def test_measures_of_short_texts(text):
    assert list(quality_rules.judge(text, []))[:6] == plain_measures(text)


@given(st.lists(st.sampled_from(["a", "b", "c", "- d", "e...", "\n", "F", "#"]), max_size=150).map(" ".join))
def test_short_circuit_gives_the_same_verdict(text):
    names = list(quality_rules.RULES)
    assert quality_rules.passes(text, names) == quality_rules.judge(text, names[::-1])[-1]


def test_quality_query(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    rows = {r.doc_id: r for r in queries.quality_verdicts(spark, data_dir).collect()}
    # Long texts take the plain count of windows too long.
    texts = docs.select("doc_id", "text").where(F.coalesce(F.length("text"), F.lit(0)) < 20_000).collect()
    assert len(rows) == docs.count() and texts
    for doc in texts:
        assert [rows[doc.doc_id][name] for name in MEASURES] == plain_measures(doc.text)
    kept = {r.doc_id for r in quality_rules.keep_good_documents(docs).select("doc_id").collect()}
    assert kept == {doc_id for doc_id, row in rows.items() if row.kept}


def test_lists_and_teasers():
    # Made-up pages of 60 different words, ten to a line.
    lines = [" ".join(f"word{i}x{j}" for j in range(10)) for i in range(6)]
    names = list(quality_rules.RULES)
    assert quality_rules.passes("\n".join(lines), names)
    assert not quality_rules.passes("\n".join(f" - {line}" for line in lines), names)
    assert not quality_rules.passes("\n".join(f"{line} ..." for line in lines), names)
