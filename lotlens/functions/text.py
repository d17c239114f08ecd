"""Description text rules: lower-casing, punctuation stripping and tokenizers.

Four word rules are offered, because listing reports have been built with
each of them:

``words``
    lower-case, then every maximal run of Unicode letters, digits and
    underscore (``It's a 4-door città`` gives it, s, a, 4, door, città).
``ascii_words``
    lower-case, split at anything but ASCII letters, digits and underscore,
    keep pieces of two or more characters (it, door, citt).
``strip_punct``
    lower-case, delete everything but Unicode word characters and white
    space, split at white space (its, a, 4door, città).
``strip_punct_ascii``
    delete everything but ASCII word characters and the ASCII white space
    ``space, \\t \\n \\v \\f \\r``, lower-case, split (its, a, 4door, citt).

All rules are JVM regular expressions, so they stay inside whole-stage code
generation; no row goes through Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of Unicode letters, digits (any numeric category, so ``²``
# counts) and underscore: the word characters of a Unicode-aware regex.
WORD_RUN = r"[\p{L}\p{N}_]+"

# The same for ASCII only.
ASCII_WORD_RUN = r"[A-Za-z0-9_]+"

# Unicode white space as text splitting treats it: separators (Zs, Zl, Zp),
# the ASCII controls tab to carriage return, the information separators
# 0x1C-0x1F and NEXT LINE (0x85).
UNICODE_SPACE = r"\p{Z}\t-\r\x1c-\x1f\x85"

# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
ASCII_SPACE = r" \t-\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase_text(text: Column | str) -> Column:
    """Full Unicode lower-casing."""
    return F.lower(_col(text))


def strip_punctuation(text: Column | str, ascii_only: bool = False) -> Column:
    """Delete every character that is neither a word character nor white space.

    Deleting (rather than replacing with a space) joins the pieces around the
    punctuation: ``A/C`` becomes ``AC`` and ``4-door`` becomes ``4door``.
    With ``ascii_only`` the word characters and white space are ASCII only,
    so accented letters are deleted too.
    """
    if ascii_only:
        pattern = "[^A-Za-z0-9_" + ASCII_SPACE + "]"
    else:
        pattern = r"[^\p{L}\p{N}_" + UNICODE_SPACE + "]"
    return F.regexp_replace(_col(text), pattern, "")


def tokenize_words(text: Column | str) -> Column:
    """Lower-cased maximal runs of Unicode letters, digits and underscore."""
    return F.regexp_extract_all(lowercase_text(text), F.lit(WORD_RUN), 0)


def tokenize_nonword(text: Column | str, min_len: int = 2) -> Column:
    """Lower-case, split at runs of non-ASCII-word characters, keep pieces of
    at least ``min_len`` characters (the empty pieces at either end go too)."""
    return filter_tokens(F.split(lowercase_text(text), "[^A-Za-z0-9_]+"), max(min_len, 1))


def tokenize_whitespace(text: Column | str, ascii_space: bool = False) -> Column:
    """Split at runs of white space and drop empty pieces."""
    space = ASCII_SPACE if ascii_space else UNICODE_SPACE
    return F.regexp_extract_all(_col(text), F.lit("[^" + space + "]+"), 0)


def tokenize_strip_punct(text: Column | str) -> Column:
    """Lower-case, delete punctuation (Unicode-aware), split at white space."""
    return tokenize_whitespace(strip_punctuation(lowercase_text(text)))


def tokenize_strip_punct_ascii(text: Column | str) -> Column:
    """Delete all but ASCII word characters and white space, lower-case, split."""
    return tokenize_whitespace(lowercase_text(strip_punctuation(text, ascii_only=True)), ascii_space=True)


TOKENIZERS: dict[str, Callable[[Column | str], Column]] = {
    "words": tokenize_words,
    "ascii_words": lambda c: tokenize_nonword(c, 2),
    "strip_punct": tokenize_strip_punct,
    "strip_punct_ascii": tokenize_strip_punct_ascii,
}


def tokenizer(name: str) -> Callable[[Column | str], Column]:
    """Look up a word rule by name (``words``, ``ascii_words``, ``strip_punct``,
    ``strip_punct_ascii``)."""
    try:
        return TOKENIZERS[name]
    except KeyError:
        raise ValueError(f"unknown tokenizer {name!r}; choose from {sorted(TOKENIZERS)}") from None


def filter_tokens(tokens: Column | str, min_len: int = 1) -> Column:
    """Drop NULL tokens and tokens shorter than ``min_len`` characters (so
    ``min_len=1`` drops empty strings)."""
    return F.filter(_col(tokens), lambda t: t.isNotNull() & (F.length(t) >= min_len))
