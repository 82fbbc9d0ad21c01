"""Secrets in texts: assigned credentials, access keys, long hexadecimal strings, and guarded values.

Besides the fixed patterns, values that stand where a credential is expected
(after words like "passphrase" or "login") are judged by how many guesses an
attacker would need.  The cheapest way to build a value from known words,
dates, repeated characters, keyboard walks and brute-force characters is
found by dynamic programming; only values that stay expensive are reported.
The known words are those that most documents of the corpus use, so ordinary
words of any language are cheap to guess.
Offsets are code points, ends are exclusive.
"""

from __future__ import annotations

import re
from math import log10

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsight.llm.texts import text_function, touching

#: Kinds kept by their pattern alone, in the order in which spans at one place are listed.
CERTAIN = ("assign", "access", "hex")
KINDS = (*CERTAIN, "guarded")
SPANS = "array<struct<kind string, start int, end int, log10_guesses double>>"

MIN_LOG10_GUESSES = 9.0
MAX_PART = 32

ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
GUARDED = re.compile(
    r"\b(?:passphrase|passcode|pass|pwd|login|credentials?|private[ _]key|bearer|auth)"
    r"[\"']?(\x20?[:=]\x20?|\x20is\x20|\x20)[\"']?([!-~]{8,})",
    re.IGNORECASE | re.ASCII,
)
URL = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*://")
#: Without a sign before it, a word in plain spelling goes on with the sentence.
PROSE = re.compile(r"[A-Za-z][a-z]*(?:[-'/][A-Za-z][a-z]*)*")

#: Common words of passwords, most common first.
PASSWORD_WORDS = (
    "password", "admin", "welcome", "login", "letmein", "monkey", "dragon", "master", "sunshine",
    "princess", "football", "baseball", "shadow", "superman", "batman", "trustno", "hello",
    "freedom", "whatever", "secret", "test", "user", "root", "guest", "default", "changeme",
    "example", "access", "summer", "winter", "spring", "autumn", "love", "angel", "pass", "key",
    "token", "server", "database", "qwerty",
)
#: Words of the corpus that a guesser knows.
MAX_WORDS = 30_000
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
NEXT_KEY = {pair for row in KEY_ROWS for a, b in zip(row, row[1:]) for pair in (a + b, b + a)}
LEET = str.maketrans("4@8310!5$7", "aabeioisst")
DATE = re.compile(r"(?:19|20)[0-9]{2}(?:[-/.]?[01][0-9](?:[-/.]?[0-3][0-9])?)?|[0-3]?[0-9][-/.][01]?[0-9][-/.](?:19|20)?[0-9]{2}")


def common_words(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """The guesser's words with their place: those of passwords, then the ``MAX_WORDS`` that most documents use.

    Words are runs of three ASCII letters or more.  All documents are counted;
    only the list, under a MB, comes to the driver.
    """
    words = F.array_distinct(F.split(F.lower(text), "[^a-z]+"))
    counts = docs.select(F.explode(words).alias("word")).where(F.length("word").between(3, MAX_PART)).groupBy("word").count()
    top = counts.where("count > 1").orderBy(F.desc("count"), "word").limit(MAX_WORDS).collect()
    return {word: place for place, word in enumerate(dict.fromkeys([*PASSWORD_WORDS, *(row.word for row in top)]), 1)}


def part_cost(part: str, words: dict[str, int]) -> float:
    """log10 of the guesses for a part of a value, by its cheapest reading."""
    lower, size = part.lower(), len(part)
    costs = [float(size)]  # ten likely characters in each place
    rank = words.get(lower) or 2 * words.get(lower.translate(LEET), 0)
    if rank:
        costs.append(log10(rank * (1 if part == lower else 2) + 1))
    if size > 2 and len(set(part)) == 1:
        costs.append(log10(12 * size))
    if size > 2 and all(a + b in NEXT_KEY for a, b in zip(lower, lower[1:])):
        costs.append(log10(50 * size))
    if size >= 4 and DATE.fullmatch(part):
        costs.append(log10(365 * 120))
    return min(costs)


def log10_guesses(value: str, words: dict[str, int]) -> float:
    """log10 of the guesses needed for a value, over all ways to cut it into parts.

    Each part after the first costs a factor of two, for the guesser has to
    try different cuts.  Parts have at most ``MAX_PART`` characters, so long
    values take linear time.
    """
    best = [0.0]
    for end in range(1, len(value) + 1):
        best.append(
            min(
                best[start] + part_cost(value[start:end], words) + (log10(2) if start else 0.0)
                for start in range(max(0, end - MAX_PART), end)
            )
        )
    return best[-1]


def find_secrets(text: str | None, words: dict[str, int]) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, log10_guesses)`` of each span, by start and then by kind; none for null.

    Addresses are no secrets.  After a sign like ``:`` the guess cost decides
    about every other value; after a mere space only about those that are not
    spelled like words.
    """
    if not text:
        return []
    found = [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    taken = touching((a, b) for _, a, b, _ in found)
    scored = [(kind, a, b, log10_guesses(value, words)) for kind, a, b, value in found]
    for m in GUARDED.finditer(text):
        value = m[2].rstrip("\"'.,;:!?)")
        if taken(*m.span()) or URL.match(value) or (m[1] == " " and PROSE.fullmatch(value)):
            continue
        if (guesses := log10_guesses(value, words)) >= MIN_LOG10_GUESSES:
            scored.append(("guarded", m.start(), m.start(2) + len(value), guesses))
    return sorted(scored, key=lambda span: (span[1], KINDS.index(span[0])))


def secrets(text: Column, words: dict[str, int]) -> Column:
    """An array of the secrets in each text; empty for null and empty texts.

    ``words`` comes from ``common_words``.
    """
    return text_function(lambda: lambda value: find_secrets(value, words), SPANS)(text)
