"""What counts as a word in this package: a run of characters other than ASCII white space, unless stated otherwise."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word, and the ASCII white space between words, as Java regular expressions.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"

_LETTERS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of letters and digits of a UTF-8 text, A to Z in lower case. All characters beyond ASCII count as letters."""
    return _LETTERS.findall((text or b"").lower())


def word_count(text: Column) -> Column:
    """Number of words as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its first ``count`` words, white space included."""
    words = F.regexp_extract_all(text, F.lit(f"{SPACE}*{WORD}"), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), count.cast("int")), "")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it.

    Higher-order functions evaluate what they capture once per element; a
    lambda variable over a one-element array is evaluated once.
    """
    return F.transform(F.array(value), body)[0]
