"""Splits texts into pre-tokens at exactly the same boundaries as tiktoken.

Regex engines follow different versions of Unicode, so they disagree on whether thousands of newer
characters are letters, and a different split produces different token ids. The split pattern's
character classes are therefore resolved with tiktoken's own engine and expanded to explicit ranges.
"""

import re
import sys
from functools import cached_property

import numpy as np
import tiktoken

# The split pattern that the rank files were trained with, and the character classes it uses.
SPLIT_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
    "|[{space}]+(?![^{space}])|[{space}]+"
)
CHARACTER_CLASSES = {"letter": r"\p{L}", "number": r"\p{N}", "space": r"\s"}

SURROGATES = slice(0xD800, 0xE000)
MAX_BMP_CODE_POINT = 0xFFFF
NON_BMP_PATTERN = f"[{chr(MAX_BMP_CODE_POINT + 1)}-{chr(sys.maxunicode)}]"


class PreTokenizer:
    """Splits text using character classes resolved on the driver, so all tasks split identically."""

    # Avoid `functools.cache`: its wrapper is pickled by name, and executors may lack this package.
    _found: dict[str, list[tuple[int, int]]] = {}

    def __init__(self) -> None:
        if not self._found:
            self._found.update(
                {
                    name: _code_point_ranges(char_class)
                    for name, char_class in CHARACTER_CLASSES.items()
                }
            )
        self._classes = self._found

    def split(self, text: str) -> list[str]:
        """Split `text` into pre-tokens that concatenate back to the original text."""
        # BMP ranges compile to a single lookup table, but non-BMP ranges are checked one by one.
        return (self._whole if self._needs_whole.search(text) else self._basic).findall(
            text
        )

    @cached_property
    def _basic(self) -> re.Pattern:
        return self._compile(SPLIT_PATTERN_TEMPLATE, MAX_BMP_CODE_POINT)

    @cached_property
    def _whole(self) -> re.Pattern:
        return self._compile(SPLIT_PATTERN_TEMPLATE)

    @cached_property
    def _needs_whole(self) -> re.Pattern:
        return self._compile(NON_BMP_PATTERN + "(?<=[{letter}{number}{space}])")

    def _compile(
        self, template: str, max_code_point: int = sys.maxunicode
    ) -> re.Pattern:
        expanded_classes = {
            name: "".join(
                f"{chr(first)}-{chr(last)}"
                for first, last in ranges
                if first <= max_code_point
            )
            for name, ranges in self._classes.items()
        }
        return re.compile(template.format(**expanded_classes))


def _code_point_ranges(char_class: str) -> list[tuple[int, int]]:
    """Return the inclusive code point ranges of a character class.

    Relies on tiktoken dropping characters that do not match its pattern when encoding.
    """
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "class", pat_str=f"{char_class}+", mergeable_ranks=byte_ranks, special_tokens={}
    )
    all_code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), SURROGATES)
    matched_chars = bytes(
        encoding.encode_ordinary(all_code_points.tobytes().decode("utf-32-le"))
    ).decode()
    code_points = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return [(int(run[0]), int(run[-1])) for run in runs]
