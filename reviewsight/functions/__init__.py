"""Column expressions shared by the operators."""

from reviewsight.functions.text import (
    base64_text,
    clean_base64,
    review_tokens,
    utf16_length,
)
from reviewsight.functions.time import epoch_prefix, epoch_timestamp, review_timestamp

__all__ = [
    "base64_text",
    "clean_base64",
    "review_tokens",
    "utf16_length",
    "epoch_prefix",
    "epoch_timestamp",
    "review_timestamp",
]
