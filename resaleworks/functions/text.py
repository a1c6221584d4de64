"""Text matching helpers with Unicode whitespace and word boundaries, and ASCII case folding."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property, and the equivalent regex.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"

# U+10000 already matches as a letter. Listing it makes Java lookbehinds use code points instead of
# UTF-16 code units, so the decorative bold letters in some titles count as letters.
_WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010000]"
WORD_START = f"(?<!{_WORD_CHARACTER})"
WORD_END = f"(?!{_WORD_CHARACTER})"


def contains_pattern(text: Column, pattern: str) -> Column:
    """Check whether the text contains the pattern, ignoring ASCII case; false for null."""
    return F.coalesce(text.rlike(f"(?i){pattern}"), F.lit(False))


def contains_any(text: Column, *phrases: str) -> Column:
    """Check whether any phrase occurs as a substring, ignoring ASCII case; false for null."""
    return contains_pattern(
        text, f"{_build_prefix_lookahead(phrases)}(?:{'|'.join(phrases)})"
    )


def contains_word(text: Column, *phrases: str) -> Column:
    """Check whether any phrase occurs as whole words, ignoring ASCII case; false for null."""
    word_pattern = f"{WORD_START}(?:{'|'.join(phrases)}){WORD_END}"
    return contains_pattern(text, _build_prefix_lookahead(phrases) + word_pattern)


def _build_prefix_lookahead(phrases: Sequence[str]) -> str:
    """Build a two-character lookahead that skips costly checks at most positions (3x speedup)."""
    first_chars, second_chars = (
        "".join(sorted({phrase[i] for phrase in phrases})) for i in (0, 1)
    )
    return f"(?=[{first_chars}][{second_chars}])"


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def extract_group(text: Column, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first match, or null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def remove_commas(text: Column) -> Column:
    """Remove thousands separators."""
    return F.replace(text, F.lit(","))


def ascii_lower(text: Column, dropping: str = "") -> Column:
    """Lowercase A-Z and remove any characters in `dropping`."""
    return F.translate(text, string.ascii_uppercase + dropping, string.ascii_lowercase)
