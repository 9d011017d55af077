"""Threshold-scaled (FracMinHash) sketches, which keep the shingle hashes in the lowest fraction of the hash range.

All texts use the same threshold, so sketch size grows with text length, the union of sketches is the
sketch of the combined texts, and containment can be estimated between texts of very different lengths.
Sketches are comparable only if they were built with the same fraction and shingle width.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    count,
    explode,
    explode_outer,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from rooftree.llm.columns import (
    Fields,
    apply_text_udf,
    iter_text_slices,
    with_struct_fields,
)
from rooftree.llm.ragged import RaggedArray
from rooftree.llm.words import SHINGLE_WORDS, hash_shingles
from rooftree.operators.joins import join_many_to_one
from rooftree.operators.sizing import repartition_if_small
from rooftree.sources.scratch import materialize

SKETCH_FRACTION = 1 / 8

# Sketches with fewer hashes are too small to give a reliable containment estimate.
MIN_SKETCH_HASHES = 32


def compute_fingerprint(
    text: Column | str,
    fraction: float = SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Return a struct of the full text's ``sketch`` (distinct sampled hashes, ascending) and ``fingerprint``.

    The fingerprint is the hex-encoded sketch. If the sketch is empty, it is ``=`` followed by a hash of
    all shingles, so that short texts do not all collide. Case and whitespace differences are ignored.
    A text that is null, empty or shorter than a shingle is treated as a single shingle.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1: {fraction}")
    threshold = int(fraction * 2**63)

    def fingerprint_batch(texts: pa.Array) -> Fields:
        shingles = hash_shingles(texts, shingle_words)
        hashes = RaggedArray((shingles.values >> 1).view(np.int64), shingles.bounds)
        sampled_hashes = hashes.where(hashes.values < threshold)
        sketches = [np.unique(sampled_hashes[i]) for i in range(len(sampled_hashes))]
        digests = np.add.reduceat(shingles.values, shingles.bounds[:-1]).tolist()
        return {
            "sketch": sketches,
            "fingerprint": [
                sketch.astype(">i8").tobytes().hex() or f"={digest:016x}"
                for sketch, digest in zip(sketches, digests)
            ],
        }

    return apply_text_udf(
        fingerprint_batch, "sketch array<bigint>, fingerprint string", text
    )


def with_fingerprints(
    docs: DataFrame,
    fraction: float = SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add the ``sketch`` and ``fingerprint`` of each ``text``, replacing existing columns with those names.

    Rows are sketched independently, including duplicates and rows with nulls; see ``compute_fingerprint``.
    """
    return with_struct_fields(
        repartition_if_small(docs), compute_fingerprint("text", fraction, shingle_words)
    )


def merge_sketches(sketch: Column | str, other: Column | str) -> Column:
    """Return the sorted union of two sketches, which is the sketch of both texts' shingles."""
    return sort_array(array_union(sketch, other))


def containment(sketch: Column | str, other: Column | str) -> Column:
    """Estimate the fraction of one text's shingles found in the other; null if the first sketch is empty."""
    return try_divide(size(array_intersect(sketch, other)), size(sketch))


def fingerprint_containment(fingerprint: Column, other: Column) -> Column:
    """Return ``containment`` for two ``compute_fingerprint`` structs, or fingerprint equality for an empty sketch.

    If the texts are available, use ``containment_with_fallback``, which also handles short texts.
    """
    exact_match = (fingerprint["fingerprint"] == other["fingerprint"]).cast("double")
    return coalesce(containment(fingerprint["sketch"], other["sketch"]), exact_match)


def exact_containment(
    text: Column | str, other: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the exact fraction of the distinct shingles in ``text`` that also occur in ``other``."""

    def compare_batch(texts: pa.Array, other_texts: pa.Array) -> Fields:
        ratios = [
            _compute_containment_ratios(texts[part], other_texts[part], shingle_words)
            for part in iter_text_slices(other_texts)
        ]
        return {"share": np.concatenate(ratios)}

    return apply_text_udf(compare_batch, "share double", text, other)["share"]


def _compute_containment_ratios(
    texts: pa.Array, other_texts: pa.Array, shingle_words: int
) -> np.ndarray:
    shingles = hash_shingles(texts, shingle_words)
    other_shingles = hash_shingles(other_texts, shingle_words)
    ratios = np.zeros(len(shingles))
    for i in range(len(shingles)):
        query = np.unique(shingles[i])
        reference = np.sort(other_shingles[i])
        ratios[i] = np.count_nonzero(
            reference.take(reference.searchsorted(query), mode="clip") == query
        ) / len(query)
    return ratios


def containment_with_fallback(
    text: Column,
    other: Column,
    sketch: Column,
    other_sketch: Column,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Estimate ``containment``, using ``exact_containment`` if the first sketch is small or the sketches are disjoint.

    This works for texts of any length, and the result is 0 only if the texts have no shingle in common.
    """
    estimate = containment(sketch, other_sketch)
    needs_fallback = (size(sketch) < MIN_SKETCH_HASHES) | (estimate == 0)
    exact = exact_containment(
        when(needs_fallback, text), when(needs_fallback, other), shingle_words
    )
    return when(needs_fallback, exact).otherwise(estimate)


def containment_in_corpus(docs: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its ``n_hashes`` and estimated ``containment`` in the whole corpus.

    Both inputs need a ``sketch`` column. The merged corpus sketch stays distributed, with one row per
    hash, so it can be of any size. Rows with the same id are also merged, and null ids form one group.
    The estimate is null for a document with no hashes.
    """
    corpus_hashes = corpus.select(
        explode("sketch").alias("hash"), lit(True).alias("known")
    ).distinct()
    doc_hashes = docs.select("doc_id", explode_outer("sketch").alias("hash")).distinct()
    joined = join_many_to_one(
        materialize(doc_hashes, "hashes").rows, corpus_hashes, ["hash"], "left"
    )
    n_hashes = count("hash")
    return joined.groupBy("doc_id").agg(
        n_hashes.alias("n_hashes"),
        try_divide(count("known"), n_hashes).alias("containment"),
    )
