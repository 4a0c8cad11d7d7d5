"""Text normalisation for account fields and message keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    translate,
    try_validate_utf8,
)

from kerbstone.functions.columns import ColumnOrName, as_column

# The characters with the Unicode White_Space property; SQL's trim removes only U+0020.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(as_column(text), lit(""))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(as_column(text), lit(""))


def trim_whitespace(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace; null becomes an empty string."""
    return btrim(null_to_empty(text), lit(WHITESPACE))


def simple_lower(text: ColumnOrName) -> Column:
    """Convert to lowercase using Unicode simple (one-to-one) case mapping.

    Full case mapping differs for only two letters: it expands the dotted capital I, and it uses
    the final form of sigma at the end of a word.
    """
    return lower(translate(text, "İΣ", "iσ"))


def try_decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(as_column(data).cast("string"))
