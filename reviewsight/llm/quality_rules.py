"""Quality rules for documents, applied as a cascade that stops at the first rejection.

A document is kept when no rule rejects it, so the order of the rules never
changes a verdict; it changes how much work rejected documents cost.
``cascade`` times each rule and counts its rejections on a small sample, and
puts the rules that reject most per second first.  ``keep_good_documents``
computes nothing beyond the first rejection; ``quality_report`` also returns
the measures behind the two base rules, which it needs for every document.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsight.llm.texts import text_function, word_bytes

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
BULLETS = ("- ", "* ", "\u2022", "\u25e6", "\u25aa")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese put no spaces between words.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3001-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

REPORT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean"
)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice, its first place included."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    inside = bytearray(len(words))
    for i, window in enumerate(windows):
        if counts[window] > 1:
            inside[i] = inside[i + 1] = inside[i + 2] = 1
    return sum(inside)


def repeated_lines(text: str) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def too_short(text: str, words: list[bytes]) -> bool:
    """Fewer than 50 words."""
    return len(words) < MIN_WORDS


def mostly_repeated_words(text: str, words: list[bytes]) -> bool:
    """More than half of the words lie in three-word windows found at least twice."""
    return 100 * repeated_words(words) > MAX_REPEAT_PERCENT * len(words)


def mostly_symbols(text: str, words: list[bytes]) -> bool:
    """More than one markup symbol for every five words."""
    return 5 * sum(map(text.count, SYMBOLS)) > len(words)


def mostly_capitals(text: str, words: list[bytes]) -> bool:
    """More than 40% of the words are longer than one character and wholly in capitals."""
    return 10 * sum(len(w) > 1 for w in filter(str.isupper, text.split())) > 4 * len(words)


def odd_word_lengths(text: str, words: list[bytes]) -> bool:
    """The mean word has fewer than 2 or more than 25 bytes.

    The upper limit does not hold for texts mostly in scripts without spaces between words.
    """
    total = sum(map(len, words))
    if total > 25 * len(words):
        return 2 * len(UNSPACED.findall(text)) <= len(text) - sum(map(text.count, SPACES))
    return total < 2 * len(words)


def mostly_repeated_lines(text: str, words: list[bytes]) -> bool:
    """More than half of the lines with words repeat an earlier line."""
    return 2 * repeated_lines(text) > sum(1 for line in text.split("\n") if line.strip(SPACES))


def mostly_list_items(text: str, words: list[bytes]) -> bool:
    """More than nine in ten of at least five lines with words begin with a bullet."""
    lines = [line for line in map(str.lstrip, text.split("\n")) if line]
    return len(lines) >= 5 and 10 * sum(line.startswith(BULLETS) for line in lines) > 9 * len(lines)


def mostly_cut_lines(text: str, words: list[bytes]) -> bool:
    """More than three in ten of at least five lines with words end in an ellipsis, like teasers."""
    lines = [line for line in map(str.rstrip, text.split("\n")) if line]
    return len(lines) >= 5 and 10 * sum(line.endswith(("...", "\u2026")) for line in lines) > 3 * len(lines)


def one_word_dominates(text: str, words: list[bytes]) -> bool:
    """A single word makes up more than 30% of the text."""
    return 10 * Counter(words).most_common(1)[0][1] > 3 * len(words)


BASE_RULES: dict[str, Callable[[str, list[bytes]], bool]] = {
    "too_short": too_short,
    "mostly_repeated_words": mostly_repeated_words,
}
RULES = BASE_RULES | {
    "mostly_symbols": mostly_symbols,
    "mostly_capitals": mostly_capitals,
    "odd_word_lengths": odd_word_lengths,
    "mostly_repeated_lines": mostly_repeated_lines,
    "mostly_list_items": mostly_list_items,
    "mostly_cut_lines": mostly_cut_lines,
    "one_word_dominates": one_word_dominates,
}


def cascade(texts: list[str]) -> list[str]:
    """Names of all rules, ordered by rejected texts per second of work on ``texts``.

    Rules that reject nothing come last, the cheapest first.
    """
    prepared = [(text, words) for text in texts if (words := word_bytes(text))]
    measured = []
    for name, rejects in RULES.items():
        began = time.perf_counter()
        rejected = sum(rejects(text, words) for text, words in prepared)
        seconds = time.perf_counter() - began + 1e-9
        measured.append((-rejected / seconds, seconds, name))
    return [name for *_, name in sorted(measured)]


def passes(text: str | None, order: list[str]) -> bool:
    """Whether no rule rejects a text; stops at the first that does.  Texts without words fail."""
    words = word_bytes(text)
    return bool(words) and not any(RULES[name](text, words) for name in order)


def judge(text: str | None, order: list[str]) -> tuple:
    """The fields of ``REPORT`` for one text; null counts as an empty text, which fails."""
    text = text or ""
    words = word_bytes(text)
    n_words, n_repeat = len(words), repeated_words(words)
    base_failed = n_words < MIN_WORDS or 100 * n_repeat > MAX_REPEAT_PERCENT * n_words
    return (
        n_words,
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        repeated_lines(text),
        n_repeat,
        base_failed,
        not base_failed and not any(RULES[name](text, words) for name in order if name not in BASE_RULES),
    )


def rule_order(docs: DataFrame, text: str = "text", sample_rows: int = 200) -> list[str]:
    """The rules in the order that suits ``docs``.

    At most ``sample_rows`` texts of up to 100,000 characters are timed where
    the job starts; every row is judged by all rules.
    """
    sample = docs.select(F.col(text).alias("text")).where(F.length("text") < 100_000)
    return cascade([row.text for row in sample.sample(0.2, seed=7).limit(sample_rows).collect()])


def quality_report(docs: DataFrame, text: str = "text") -> Column:
    """A struct column with the measures and the verdict for the texts of ``docs``."""
    order = rule_order(docs, text)
    return text_function(lambda: lambda value: judge(value, order), REPORT)(F.col(text))


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their columns unchanged."""
    order = rule_order(docs, text)
    return docs.where(text_function(lambda: lambda value: passes(value, order), "boolean")(F.col(text)))
