"""Blank checks and tokenization for free text."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewsurge.functions.columns import as_column

# A term is a run of two or more Unicode letters, numbers or underscores. Listing a-z first avoids
# the Unicode lookup for most characters.
TERM_CHARACTERS = r"a-z\p{L}\p{N}_"
MIN_TERM_LENGTH = 2

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"
)


def trim_spaces(text: Column | str) -> Column:
    """Trim leading and trailing space separators."""
    return F.btrim(text, F.lit(SPACE_SEPARATORS))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only space separators. Never returns null."""
    return F.coalesce(~as_column(text).rlike(r"\P{Zs}"), F.lit(True))


def has_visible_text(text: Column | str) -> Column:
    """Check for any non-whitespace character. Tabs and line breaks count as whitespace."""
    return as_column(text).rlike(r"\P{IsWhite_Space}")


def terms(text: Column | str, stop_words: Collection[str] = ()) -> Column:
    """Tokenize text into lowercase terms, removing stop words but keeping order and duplicates."""
    pattern = f"[{TERM_CHARACTERS}]{{{MIN_TERM_LENGTH},}}"
    tokens = F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)
    return (
        F.filter(tokens, lambda term: ~term.isin(list(stop_words)))
        if stop_words
        else tokens
    )


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and replace non-term characters with spaces.

    Yields the same terms as ``terms`` in a single string, which is much cheaper to pass to Arrow.
    """
    return F.regexp_replace(F.lower(text), f"[^{TERM_CHARACTERS} ]+", " ")
