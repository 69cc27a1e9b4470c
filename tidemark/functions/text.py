"""Text columns: comma splitting with the usual Java rules, blank tests, prefixes."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not white space in Java's sense (U+3000 is white space,
# U+00A0 is not): the test behind "has at least one visible character".
VISIBLE_CHAR = r"\P{javaWhitespace}"


def not_blank(col: Column) -> Column:
    """True when ``col`` holds a visible character; false for null, '', spaces, tabs, U+3000."""
    return F.coalesce(col.rlike(VISIBLE_CHAR), F.lit(False))


def split_tokens(col: Column, sep: str = ",") -> Column:
    """Split text at every ``sep`` the way ``String.split`` does.

    Trailing empty tokens are removed, leading and inner ones kept: ``''`` gives one
    empty token, ``',,'`` none, ``'a,,b,'`` gives a, '', b.  Null stays null.
    """
    quoted = re.escape(sep)
    stripped = F.regexp_replace(col, f"(?:{quoted})+\\z", "")
    return (F.when(col.isNull(), F.lit(None).cast("array<string>"))
            .when((F.length(col) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, quoted, -1)))


def prefixed(col: Column, prefix: str) -> Column:
    """``prefix`` followed by the text; null stays null."""
    return F.concat(F.lit(prefix), col)


def trim_blank(col: Column) -> Column:
    """The text without leading and trailing white space, in the sense of `not_blank`."""
    return F.regexp_replace(col, r"\A\p{javaWhitespace}+|\p{javaWhitespace}+\z", "")
