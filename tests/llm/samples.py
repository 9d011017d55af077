"""Synthetic text samples for tests."""

from __future__ import annotations

import re
from random import Random

from rooftree.llm.words import WORD_PATTERN

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

SYLLABLES = "ka lo mi ne ru sa ti vo ür ña".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "one",
    "He'll say it's 'tis, I'M   sure\tthey've 'd''s\n\n  done  ",
    "Ünïcödé  spaces here\u0085and\x1cthere ²½ ٣4 漢字かな 🙂🙂 é",
    "a<|endoftext|>b  <|endoftext|> 's<|endoftext|><|endoftext|",
    "nul\x00inside \x00 \r\n crlf\r\n\x0b\x0c",
    "a" * 5001 + " " * 3000 + "=" * 2049,
]


def prose(random: Random, n_words: int) -> str:
    """Generate sentences of synthetic words, three sentences per line."""
    words = [
        "".join(random.choices(SYLLABLES, k=random.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return ordinary documents mixed with edge-case and very long texts, null and duplicate IDs, and duplicate rows."""
    rng = Random(1)
    texts = [*EDGE_CASE_TEXTS, *(prose(rng, size) for size in (3, 40, 70, 200, 60_000))]
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[-2],
        rows[-2],
        rows[0],
        (None, texts[-3]),
        (None, None),
        (3, texts[-2]),
        (-(2**63), "low"),
    ]
