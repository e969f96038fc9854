"""Whitespace and case normalization for labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, initcap, lit, regexp_replace, when

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Strip surrounding whitespace, including the tabs and no-break spaces ``trim`` ignores."""
    return btrim(text, lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Capitalize every run of letters: ``oxmere-on-sea`` becomes ``Oxmere-On-Sea``."""
    # initcap only treats spaces as word boundaries, so temporarily prefix each run with one.
    spaced = regexp_replace(text, r"\p{L}+", " $0")
    return regexp_replace(initcap(spaced), r" (?=\p{L})", "")


def respell(text: Column, common_values: Sequence[str] = ()) -> Column:
    """Strip and title-case a string, with a fast path for already normalized ``common_values``."""
    normalized = [value for value in common_values if value == value.strip().title()]
    is_normalized = (
        text.isin(normalized) if normalized else text.rlike(r"\A[A-Z][a-z]*+\z")
    )
    return when(is_normalized, text).otherwise(title_case(strip(text)))


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return when(text != "", text)
