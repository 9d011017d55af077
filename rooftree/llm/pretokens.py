r"""Pre-tokenization for byte-level BPE: split text into pre-tokens, the spans that no token may cross.

Pre-tokens are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a character depends only on the adjacent characters, so a whole batch of texts
is split with a few vectorized operations, without creating a Python object per match.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

from rooftree.errors import ConfigError
from rooftree.llm.ragged import RaggedArray

# Suffixes that form a single pre-token with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_LETTER, _NUMBER, _SPACE = 1, 2, 3
_SURROGATES = slice(0xD800, 0xE000)


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def _build_char_categories() -> np.ndarray:
    """Categorize each code point using the tokenizer library's Unicode version, which may differ from Python's."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = np.delete(code_points, _SURROGATES).tobytes().decode("utf-32-le")
    categories = np.zeros(len(code_points), np.uint8)
    for category, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        category_chars = Replace(Regex(negated_pattern), "").normalize_str(all_chars)
        categories[np.frombuffer(category_chars.encode("utf-32-le"), "<u4")] = category
    return categories


class Pretokenizer:
    """Splits texts into pre-tokens. Each special token is one pre-token and splits the surrounding text."""

    def __init__(self, special_tokens: Sequence[str] = ()) -> None:
        self._kinds = _build_char_categories()
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile("|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )

    def __call__(self, texts: pa.Array) -> RaggedArray:
        """Return the pre-tokens of each text as binary strings."""
        text_bytes = RaggedArray.of_strings(texts)
        joined_text = text_bytes.values.tobytes().decode()
        byte_offsets = np.flatnonzero(np.append(text_bytes.values & 0xC0 != 0x80, True))
        char_bounds = np.searchsorted(byte_offsets, text_bytes.bounds)
        special_spans = self._special_spans(joined_text, char_bounds)

        is_boundary = np.zeros(len(joined_text) + 1, bool)
        is_boundary[char_bounds] = True
        is_boundary[special_spans] = True
        is_start = self._match_starts(
            np.frombuffer(joined_text.encode("utf-32-le"), "<u4"), is_boundary
        )
        for start, end in special_spans:
            is_start[start + 1 : end] = False

        split_offsets = byte_offsets[np.flatnonzero(is_start)]
        return RaggedArray(
            RaggedArray(text_bytes.values, split_offsets).to_strings(),
            np.searchsorted(split_offsets, text_bytes.bounds),
        )

    def _special_spans(self, joined_text: str, char_bounds: np.ndarray) -> np.ndarray:
        text_spans = (
            zip(char_bounds[:-1].tolist(), char_bounds[1:].tolist())
            if self._special
            else ()
        )
        return np.array(
            [
                match.span()
                for span in text_spans
                for match in self._special.finditer(joined_text, *span)
            ],
            int,
        )

    def _match_starts(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the positions where a match starts. Matching never looks across a boundary."""
        categories = self._kinds.take(code_points)
        is_start = is_boundary.copy()
        is_start[1:-1] |= categories[1:] != categories[:-1]

        # Split off the last character of a whitespace run. If it is a plain space, attach it to the next run.
        is_last_space = (
            (categories[:-1] == _SPACE)
            & (categories[1:] != _SPACE)
            & ~is_boundary[1:-1]
        )
        is_start[:-2] |= is_last_space
        is_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start
