"""Text expressions: lenient base64 decoding, lengths and the review tokeniser.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of the standard base64 alphabet, padding included.  Anything else
# in a review_text value (quotes, line breaks, spaces) is noise from the export.
# Each character is listed: Java tests a negated set of ranges many times slower.
BASE64_NOISE = f"[^{ascii_letters}{digits}+/=]"

# The tokeniser keeps ASCII word characters and the space that separates tokens.
NON_TOKEN_CHARS = f"[^{ascii_letters}{digits}_ ]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_base64(raw: str | Column) -> Column:
    """Strip everything outside the base64 alphabet, then trailing padding.

    Dropping the trailing ``=`` makes padding optional; ``try_to_binary``
    accepts the unpadded form and still rejects impossible lengths and
    padding in the middle of the value.
    """
    stripped = F.regexp_replace(_col(raw), BASE64_NOISE, "")
    return F.rtrim(stripped, F.lit("="))


def base64_text(raw: str | Column, strict: bool = False) -> Column:
    """Decode a base64 column into UTF-8 text.

    Invalid UTF-8 sequences become U+FFFD.  A value that is not decodable gives
    NULL, or fails the query when ``strict`` is set.
    """
    cleaned = clean_base64(raw)
    decoded = F.try_to_binary(cleaned, F.lit("base64"))
    if strict:
        decoded = F.when(
            _col(raw).isNull() | decoded.isNotNull(), decoded
        ).otherwise(F.raise_error(F.concat(F.lit("undecodable base64 value: "), _col(raw))))
    return F.make_valid_utf8(decoded.cast("string"))


def utf16_length(text: str | Column) -> Column:
    """Number of UTF-16 code units of a string (2 per supplementary character)."""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("int")


def review_tokens(text: str | Column) -> Column:
    """Tokens of a review text as the sentiment jobs see them.

    The text is split at U+0020 only; from each piece every character but an
    ASCII letter, digit or underscore is deleted; the rest is lower-cased and
    empty pieces are dropped.  Order and repeats are kept, so ``good\\nbad``
    is the single token ``goodbad`` and ``Cafe`` with an accent is ``caf``.
    Deleting first and splitting afterwards is the same, since the space is
    the only separator and is never deleted.  NULL text gives NULL.
    """
    kept = F.lower(F.regexp_replace(_col(text), NON_TOKEN_CHARS, ""))
    return F.array_remove(F.split(kept, " "), "")
