"""Tokenising expressions, all evaluated inside the JVM (no Python per row).

Two token kinds are used throughout:

* whitespace words - maximal runs of characters that are not Unicode white
  space.  White space is Java's Unicode ``\\s`` (space, tab, line breaks,
  U+00A0, U+2000-U+200A, U+3000, ...) plus the information separators
  U+001C-U+001F, which Python's ``str.split`` also treats as white space.
  U+200B (zero width space) is not white space and stays inside a word.
* letter tokens - maximal runs of the ASCII letters a-z in lower-cased text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of non-white-space characters (Java regex, Unicode classes on).
WORD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"
# Maximal runs of ASCII lower-case letters.
LETTER_PATTERN = r"[a-z]+"
# A whole value made only of white space (or empty).
BLANK_PATTERN = r"^(?U)[\s\x1c-\x1f]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_words(text: Column | str) -> Column:
    """Array of the whitespace words of ``text``; null text gives an empty array."""
    t = _col(text)
    return F.coalesce(F.regexp_extract_all(t, F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))


def lower_whitespace_words(text: Column | str) -> Column:
    """Whitespace words of the lower-cased text (full Unicode lower-casing)."""
    return whitespace_words(F.lower(_col(text)))


def letter_tokens(text: Column | str, pattern: str = LETTER_PATTERN) -> Column:
    """Array of letter tokens of the lower-cased text; null text gives an empty array."""
    t = F.lower(_col(text))
    return F.coalesce(F.regexp_extract_all(t, F.lit(pattern), 0), F.array().cast("array<string>"))


def word_count_of(text: Column | str) -> Column:
    """Number of whitespace words in ``text`` (0 for null)."""
    return F.size(whitespace_words(text)).cast("bigint")


def is_blank(text: Column | str) -> Column:
    """True when the text is null, empty or only white space."""
    t = _col(text)
    return t.isNull() | t.rlike(BLANK_PATTERN)


# The same token classes in RE2 syntax (DuckDB), for SQL that states results:
# Java's Unicode white space spelled out, plus U+001C-U+001F.
WORD_PATTERN_RE2 = (
    r"[^\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
)
BLANK_PATTERN_RE2 = (
    r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*"
)
