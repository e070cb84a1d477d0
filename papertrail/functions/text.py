"""Column expressions for names, titles and word tokens.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every white space character, as Python's str.isspace() defines it: the ASCII
# controls tab to carriage return, the separators 0x1C-0x1F, space, next line,
# no-break space and the Unicode space separators. Written with escapes that
# both Java and RE2 regular expressions accept.
WHITE_SPACE = (
    r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Patterns anchor at the very end with \z: in Java regular expressions ``$``
# also matches before a final line break, which would strip a comma from ",\n".

# Description words are separated by white space, commas, hyphens and slashes.
WORD_SEPARATORS = rf"[{WHITE_SPACE},/-]+"


def strip_white_space(col: Column) -> Column:
    """Remove white space at both ends (Spark's ``trim`` removes only blanks)."""
    return F.regexp_replace(col, rf"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\z", "")


def words(col: Column) -> Column:
    """Description words: split on separators, empty tokens dropped, case kept."""
    return F.filter(F.split(col, WORD_SEPARATORS), lambda w: w != F.lit(""))


def normalise_title(col: Column) -> Column:
    """Matching key of a title.

    Deletes every dot, then strips leading commas, leading white space,
    trailing commas and trailing white space, in that order. Case is kept.
    """
    t = F.regexp_replace(col, r"\.", "")
    t = F.regexp_replace(t, r"^,+", "")
    t = F.regexp_replace(t, rf"^[{WHITE_SPACE}]+", "")
    t = F.regexp_replace(t, r",+\z", "")
    return F.regexp_replace(t, rf"[{WHITE_SPACE}]+\z", "")


def dotted_initials(col: Column) -> Column:
    """``AB`` becomes ``A.B.``; initials already holding a dot are kept as written."""
    return F.when(col.contains("."), col).otherwise(F.regexp_replace(col, "(.)", "$1."))


def person_name(last_name: Column, initials: Column) -> Column:
    """``Surname, I.N.``, or null when either part is missing or empty."""
    ok = last_name.isNotNull() & (last_name != "") & initials.isNotNull() & (initials != "")
    return F.when(ok, F.concat(last_name, F.lit(", "), dotted_initials(initials)))


def without_nulls(arr: Column) -> Column:
    """The array without null elements; a null array becomes empty."""
    return F.filter(F.coalesce(arr, F.array().cast("array<string>")), lambda x: x.isNotNull())
