"""Tokenizers for text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of ASCII letters, digits and '_'; everything else separates.
WORD_SEPARATOR = r"[^A-Za-z0-9_]+"
# White space for case-kept tokens: space, tab, line feed, carriage return,
# form feed and vertical tab.
SPACE_SEPARATOR = "[ \t\n\r\f\u000b]+"


def words(line: Column) -> Column:
    """Lower-cased word tokens of a line, empty tokens dropped.

    Non-ASCII letters separate words, so 'Ærøvik' gives 'r' and 'vik'.
    """
    return F.filter(F.split(F.lower(line), WORD_SEPARATOR), lambda t: t != "")


def space_tokens(line: Column) -> Column:
    """Case-kept tokens split at white space, empty tokens dropped."""
    return F.filter(F.split(line, SPACE_SEPARATOR), lambda t: t != "")
