"""Document quality filtering based on the fraction of text in content lines.

A conditional random field labels each line as content or boilerplate, using the line's features and the
adjacent labels. Two heuristic rules take precedence: a text must not be too short or too repetitive.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from rooftree.llm.columns import Fields, apply_text_udf, with_struct_fields
from rooftree.llm.crf import (
    LinearChainCRF,
    binarize_features,
    deterministic_sample,
    fit_crf,
    encode_labelled_sequences,
)
from rooftree.llm.ragged import RaggedArray
from rooftree.llm.words import hash_ngrams, mix_hashes, split_words
from rooftree.operators.sizing import repartition_if_small

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3

# Phrases found in legal and site notices. A matching line is a notice unless it is longer than NOTICE_WORDS.
NOTICE_PATTERN = (
    r"©|all rights reserved|(licensed|released) under|privacy policy|terms of (use|service)|(uses?|accept) cookies"
    r"|click here|read more|skip to content|share this|subscribe to|enable javascript"
)
NOTICE_WORDS = 20

_LINES_PER_CHUNK = 8
_CHUNKS_PER_SEQUENCE = 3

_BYTE_CATEGORIES = {
    "letter": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": SYMBOLS.encode(),
    "exclamation": b"!?",
    "uncounted": string.whitespace.encode() + bytes(range(0x80, 0xC0)),
    "punctuation": bytes(range(0x100)),
}
_BYTE_TO_CATEGORY = np.array(
    [
        [byte in members for members in _BYTE_CATEGORIES.values()].index(True)
        for byte in range(0x100)
    ]
)

_QUALITY_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " base_failed boolean, kept boolean, content_share double, content_lines array<boolean>"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds: minimum word count, maximum repeated-word ratio and minimum content ratio."""

    min_words: int = 50
    max_repeat_share: float = 0.5
    min_content_share: float = 0.5


@dataclass(frozen=True)
class _LineFeatures:
    """Features of the non-blank lines in a batch: one sequence per text, plus per-line counts and notice flags."""

    chains: RaggedArray
    counts: dict[str, np.ndarray]
    notices: np.ndarray


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 50_000,
) -> LinearChainCRF:
    """Train the line classifier on up to ``max_documents`` labelled documents and ``max_lines`` of their lines.

    ``labels`` maps ``doc_id`` to ``quality`` (0 or 1). Rows with a null are ignored, and a document with
    both labels is used for both classes. Lines of a high-quality document are labelled as content, except
    for notices and duplicate lines. Chunks of different documents are concatenated so that the model also
    sees transitions between classes. With no positive examples, every line is classified as content.
    """
    sampled_labels = deterministic_sample(
        labels.select("doc_id", (col("quality") > 0).alias("good")).dropna(),
        max_documents,
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .distinct()
    )

    def label_lines(texts: pa.Array, doc_labels: pa.Array) -> Fields:
        lines = _extract_line_features(texts)
        in_positive_doc = pc.equal(doc_labels, "true").to_numpy(zero_copy_only=False)[
            lines.chains.owners()
        ]
        return {
            "items": encode_labelled_sequences(
                lines.chains,
                in_positive_doc & ~lines.notices & ~lines.counts["n_dup_lines"],
            )
        }

    items = apply_text_udf(
        label_lines, "items array<binary>", "text", col("good").cast("string")
    )["items"]
    sequences = examples.select(
        xxhash64("doc_id", "text").alias("key"), items.alias("items")
    )
    return fit_crf(sequences, max_lines, _LINES_PER_CHUNK, _CHUNKS_PER_SEQUENCE)


def score_quality(
    docs: DataFrame, model: LinearChainCRF, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics computed over the full ``text``, and a ``kept`` flag for rows that pass the filter.

    The counts are ``n_words``; ``word_chars``, the code points in those words; ``n_symbols``; ``n_dup_lines``,
    the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the words in any repeated
    trigram. ``base_failed`` is true if a heuristic rule rejects the text. ``content_lines`` labels each
    non-blank line, and ``content_share`` is the fraction of ``word_chars`` in content lines.

    Null and empty texts have zero counts and are rejected. A text exactly at a threshold passes. Rows are
    scored independently, including duplicates. Input columns are preserved unless an output column has
    the same name.
    """
    return with_struct_fields(
        repartition_if_small(docs), _build_quality_column(model, rules)
    )


def drop_low_quality(
    docs: DataFrame, model: LinearChainCRF, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, unchanged."""
    return repartition_if_small(docs).where(_build_quality_column(model, rules)["kept"])


def _build_quality_column(model: LinearChainCRF, rules: QualityRules) -> Column:
    def score_batch(texts: pa.Array) -> Fields:
        lines = _extract_line_features(texts)
        totals = {
            name: lines.chains.sums(counts) for name, counts in lines.counts.items()
        }
        is_content = model.decode(lines.chains)
        content_ratio = lines.chains.sums(
            is_content * lines.counts["word_chars"]
        ) / np.maximum(totals["word_chars"], 1)
        too_short = totals["n_words"] < rules.min_words
        base_failed = too_short | (
            totals["n_repeat_words"] > rules.max_repeat_share * totals["n_words"]
        )
        return totals | {
            "base_failed": base_failed,
            "kept": ~base_failed & (content_ratio >= rules.min_content_share),
            "content_share": content_ratio,
            "content_lines": RaggedArray(is_content, lines.chains.bounds).to_lists(),
        }

    return apply_text_udf(score_batch, _QUALITY_SCHEMA, "text")


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    all_lines = RaggedArray.of_lists(pc.split_pattern(texts, "\n"))
    words = split_words(all_lines.values)
    has_words = words.sizes() > 0
    lines = RaggedArray.of_sizes(
        all_lines.values.filter(has_words), all_lines.sums(has_words)
    )
    words = RaggedArray.of_sizes(words.values, words.sizes()[has_words])

    line_bytes = RaggedArray.of_strings(lines.values)
    bin_indices = np.repeat(
        np.arange(len(line_bytes)) * len(_BYTE_CATEGORIES), line_bytes.sizes()
    ) + _BYTE_TO_CATEGORY.take(line_bytes.values)
    histogram = np.bincount(
        bin_indices, minlength=len(line_bytes) * len(_BYTE_CATEGORIES)
    ).reshape(-1, len(_BYTE_CATEGORIES))
    category_counts = dict(zip(_BYTE_CATEGORIES, histogram.T))
    n_words = words.sizes()
    n_chars = line_bytes.sizes() - category_counts["uncounted"]
    n_repeated = words.sums(
        _flag_repeated_ngrams(RaggedArray(words.values, words.bounds[lines.bounds]))
    )
    is_duplicate = _flag_duplicate_lines(lines)
    is_notice = _flag_notice_lines(lines.values, n_words)
    last_word_bytes = RaggedArray.of_strings(words.values.take(words.bounds[1:] - 1))

    features = binarize_features(
        [
            (n_words, (1, 2, 4, 8, 16, 32, 64)),
            (n_chars / n_words, (2.5, 3.5, 6.5, 8)),
            (category_counts["capital"] / n_chars, (0.1, 0.3, 0.5)),
            (category_counts["digit"] / n_chars, (0.05, 0.2, 0.5)),
            (category_counts["symbol"] / n_words, (0, 0.1, 0.25, 0.4, 1)),
            (category_counts["exclamation"] / n_words, (0.2, 0.5, 1)),
            (category_counts["punctuation"] / n_chars, (0, 0.1, 0.3)),
            (n_repeated / n_words, (0.2, 0.5, 0.9)),
            (
                np.isin(
                    last_word_bytes.values[last_word_bytes.bounds[1:] - 1],
                    list(b'.!?"'),
                ),
                (0,),
            ),
            (is_duplicate, (0,)),
            (is_notice, (0,)),
        ]
    )
    counts = {
        "n_words": n_words,
        "word_chars": n_chars,
        "n_symbols": category_counts["symbol"],
        "n_dup_lines": is_duplicate,
        "n_repeat_words": n_repeated,
    }
    return _LineFeatures(RaggedArray(features, lines.bounds), counts, is_notice)


def _flag_repeated_ngrams(words: RaggedArray) -> np.ndarray:
    """Flag the words of every n-gram whose 64-bit hash occurs more than once in the same text."""
    ngrams = hash_ngrams(words, WINDOW_WORDS)
    doc_indices = ngrams.owners()
    _, inverse, counts = np.unique(
        mix_hashes(ngrams.values, doc_indices), return_inverse=True, return_counts=True
    )
    repeated = np.flatnonzero(counts[inverse] > 1)
    starts = repeated + (words.bounds - ngrams.bounds)[doc_indices[repeated]]
    flags = np.zeros(words.bounds[-1], bool)
    flags[starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return flags


def _flag_duplicate_lines(lines: RaggedArray) -> np.ndarray:
    _, first_indices = np.unique(
        lines.owners() << 32 | lines.values.dictionary_encode().indices.to_numpy(),
        return_index=True,
    )
    flags = np.ones(lines.bounds[-1], bool)
    flags[first_indices] = False
    return flags


def _flag_notice_lines(lines: pa.Array, n_words: np.ndarray) -> np.ndarray:
    flags = n_words <= NOTICE_WORDS
    matches = pc.match_substring_regex(
        lines.filter(flags), NOTICE_PATTERN, ignore_case=True
    )
    flags[np.flatnonzero(flags)] = matches.to_numpy(zero_copy_only=False)
    return flags
