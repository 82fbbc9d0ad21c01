"""Column functions over whole texts, written as one Python function per text.

``text_function`` wraps such a function as an Arrow UDF; ``slice_function`` takes
one for a few hundred texts at once.  Texts are unpacked
and results handed back a few hundred at a time, so a batch of long texts
never exists twice in a Python worker's memory.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, _parse_datatype_string

#: Words are what spaces and the ASCII controls tab to carriage return leave between them.
WORD = r"[^\x20\x09-\x0D]+"
SLICE_ROWS = 256

_find_words = re.compile(WORD).findall


def words(text: str | None) -> list[str]:
    """The words of ``text`` in order; none for null."""
    return _find_words(text) if text else []


def word_bytes(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8; splitting bytes cuts at exactly the same six characters."""
    return text.encode().split() if text else []


def touching(spans: Iterable[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A function that tells whether a span from start to end overlaps any of ``spans``."""
    ordered = sorted(spans)
    starts = [start for start, _ in ordered]
    farthest = list(accumulate((end for _, end in ordered), max))

    def overlaps(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and farthest[before - 1] > start

    return overlaps


def text_function(make: Callable[[], Callable], returns: str) -> Callable[[Column], Column]:
    """A column function that applies ``make()`` to every value of a text column.

    ``make`` runs once per task and returns the function for a single text
    (null arrives as None).  For a struct type the function returns a tuple
    in the order of the fields.
    """

    def each() -> Callable[[list], list]:
        apply = make()
        return lambda texts: [apply(text) for text in texts]

    return slice_function(each, returns)


def slice_function(make: Callable[[], Callable[[list], list]], returns: str) -> Callable[[Column], Column]:
    """Like ``text_function``, for functions that take a list of texts and return a list of results."""
    kind: DataType = _parse_datatype_string(returns)
    arrow = to_arrow_type(kind)
    names = kind.fieldNames() if hasattr(kind, "fieldNames") else None

    def values(results: list) -> pa.Array:
        if names is None:
            return pa.array(results, arrow)
        columns = zip(*results) if results else [[] for _ in names]
        fields = [arrow.field(i) for i in range(arrow.num_fields)]
        return pa.StructArray.from_arrays(
            [pa.array(list(c), f.type) for c, f in zip(columns, fields, strict=True)], fields=fields
        )

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = make()
        for batch in batches:
            for start in range(0, max(len(batch), 1), SLICE_ROWS):
                yield values(apply(batch.slice(start, SLICE_ROWS).to_pylist()))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, kind)


def letter_count(column: str, characters: str) -> Column:
    """How many of ``characters`` a text column holds, as a built-in expression."""
    return F.length(column) - F.length(F.translate(column, characters, ""))
