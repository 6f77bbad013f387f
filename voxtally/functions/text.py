"""Text cleaning and tokenising expressions."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII punctuation characters stripped from both ends of a token.
ASCII_PUNCTUATION = string.punctuation

# ASCII white space that separates sentiment tokens: space, tab, CR, LF,
# vertical tab and form feed (a Java regular expression class).
ASCII_WHITESPACE_RUN = "[ \\t\\r\\n\\x0B\\f]+"

_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_commas(c: Column | str) -> Column:
    """Delete every comma (U+002C) and put nothing in its place."""
    return F.translate(_col(c), ",", "")


def strip_newlines(c: Column | str) -> Column:
    """Delete every CR and LF and put nothing in their place."""
    return F.translate(_col(c), "\r\n", "")


def strip_separators(c: Column | str) -> Column:
    """Delete commas, CR and LF: the text as it travels on the wire."""
    return F.translate(_col(c), ",\r\n", "")


def ascii_lower(c: Column | str) -> Column:
    """Lower-case A to Z only; every other character, and the length, stays."""
    return F.translate(_col(c), _UPPER, _LOWER)


def split_spaces(c: Column | str) -> Column:
    """Split on the single space character only, keeping empty pieces."""
    return F.split(_col(c), " ", -1)


# One token: from the first to the last character of a white-space-free
# run that is not ASCII punctuation (Java's \s and \p{Punct} are ASCII-only).
TOKEN_PATTERN = "[^\\s\\p{Punct}](?:\\S*[^\\s\\p{Punct}])?"


def sentiment_tokens(c: Column | str, whole: Sequence[str] = ()) -> Column:
    """Tokens for scoring: split on ASCII white space, strip ASCII
    punctuation from both ends, drop empty tokens.  Case is kept.  A piece
    that equals one of the lower-case strings ``whole``, ignoring case, stays
    as it is: emoticons such as ``:)`` consist of what is stripped elsewhere.

    One regular-expression pass extracts exactly those tokens: each match
    runs from the first to the last non-punctuation character of a piece,
    and pieces of punctuation alone give no match."""
    pattern = TOKEN_PATTERN
    if whole:
        literals = "|".join("".join("\\" + ch if ch in ASCII_PUNCTUATION else ch for ch in w)
                            for w in sorted(whole))
        pattern = f"(?<!\\S)(?iu:{literals})(?!\\S)|{TOKEN_PATTERN}"
    return F.regexp_extract_all(_col(c), F.lit(pattern), 0)


def split_white_space(c: Column | str) -> Column:
    """Pieces between ASCII white space; the first and last may be empty."""
    return F.split(_col(c), ASCII_WHITESPACE_RUN)


def strip_punctuation(c: Column | str) -> Column:
    """Delete ASCII punctuation at both ends."""
    return F.btrim(_col(c), F.lit(ASCII_PUNCTUATION))


def has_bare_edge(c: Column | str) -> Column:
    """Whether a string begins or ends with ASCII punctuation."""
    return _col(c).rlike("^\\p{Punct}|\\p{Punct}$")


def count_char(c: Column | str, ch: str) -> Column:
    """Number of occurrences of one character."""
    c = _col(c)
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))
