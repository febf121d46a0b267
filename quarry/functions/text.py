"""Title text as words.

All expressions are built-in Spark functions, so they run inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters that are not Unicode whitespace. Java's
# Unicode White_Space class lacks the four information separators U+001C to
# U+001F, which Python's str.split() also splits on, so they are added.
WORD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"

# The 32 ASCII punctuation characters: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
# Java's \p{Punct}, without the Unicode flag, is exactly this set.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
PUNCTUATION_PATTERN = r"\p{Punct}"


def words(text: Column) -> Column:
    """Split text at runs of Unicode whitespace; no empty words; null gives an empty array."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))


def upper(text: Column) -> Column:
    """Full Unicode upper-casing, where one character may become several (ß gives SS)."""
    return F.upper(text)


def strip_punctuation(text: Column) -> Column:
    """Delete the 32 ASCII punctuation characters; every other character stays."""
    return F.regexp_replace(text, PUNCTUATION_PATTERN, "")


def has_punctuation(text: Column) -> Column:
    """True when the text holds one of the 32 ASCII punctuation characters."""
    return text.rlike(PUNCTUATION_PATTERN)


def has_whitespace(text: Column) -> Column:
    """True when the text holds a Unicode whitespace character (as :func:`words` splits on)."""
    return text.rlike(r"(?U)[\s\x1c-\x1f]")


def upper_words(text: Column) -> Column:
    """The words of the text, each upper-cased."""
    return F.transform(words(text), lambda w: F.upper(w))


def clean_upper_words(text: Column) -> Column:
    """Words of the text after deleting ASCII punctuation, each upper-cased."""
    return upper_words(strip_punctuation(text))
