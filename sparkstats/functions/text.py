"""Tokenizing expressions, all JVM-side regular expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, line feed, carriage return,
# form feed and vertical tab.  No other character separates words.
ASCII_SPACE_RUN = "[ \\t\\n\\r\\f\\x0B]+"

# Word mode splits on runs of characters that are not Unicode letters,
# decimal digits or underscore.
NON_WORD_RUN = "[^\\p{L}\\p{Nd}_]+"


def lower_simple(text: Column) -> Column:
    """Lower-case one character at a time: a capital dotted I gives i, and a final sigma keeps its usual form."""
    return F.lower(F.translate(text, "\u0130\u03a3", "i\u03c3"))


def space_words(text: Column) -> Column:
    """Maximal runs of non-white-space characters, case and punctuation kept."""
    return F.filter(F.split(text, ASCII_SPACE_RUN, -1), lambda w: F.length(w) > 0)


def space_tokens(text: Column) -> Column:
    """Space mode: lower-case, then split on white-space runs."""
    return space_words(lower_simple(text))


def word_tokens(text: Column, min_length: int = 3) -> Column:
    """Word mode: lower-case, split on non-word runs, keep tokens of min_length or more."""
    pieces = F.split(lower_simple(text), NON_WORD_RUN, -1)
    return F.filter(pieces, lambda w: F.length(w) >= min_length)


def collapse_space(text: Column) -> Column:
    """Lower-case, collapse white-space runs to one space and trim both ends."""
    return F.regexp_replace(
        F.regexp_replace(lower_simple(text), ASCII_SPACE_RUN, " "), "^ | $", ""
    )
