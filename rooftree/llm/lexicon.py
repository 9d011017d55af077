"""Lexicons (tables with one row per distinct token) and per-document sums of their values.

A lexicon has the columns ``token`` (binary), ``count`` and any value columns. It grows with the corpus,
so it is never collected in full. Only the most frequent tokens, which would be hot join keys, are sent
to every task; all other tokens are looked up with a shuffle join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    length,
    lit,
    log2,
    xxhash64,
)

from rooftree.llm.columns import readable, iter_text_slices
from rooftree.llm.ragged import RaggedArray
from rooftree.operators.joins import repeat_rows
from rooftree.operators.sizing import repartition_if_small
from rooftree.sources.scratch import materialize

# Splits a batch of texts into binary tokens.
Splitter = Callable[[pa.Array], RaggedArray]

# Computes one metric for each text in a batch from its dictionary-encoded tokens.
Measure = Callable[[RaggedArray], np.ndarray]

# Maximum number and length of the tokens sent to every task (16 MB in total).
FREQUENT_TOKENS = 1 << 19
FREQUENT_TOKEN_BYTES = 32


def count_distinct_tokens(docs: DataFrame, tokenize: Splitter) -> DataFrame:
    """Return each distinct ``token`` in the corpus with its ``count``, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            counts = pc.value_counts(
                pa.chunked_array(
                    [tokenize(texts[part]).values for part in iter_text_slices(texts)]
                )
            )
            yield pa.record_batch(counts.flatten(), ["token", "count"])

    counts = repartition_if_small(
        docs.select(readable("text").alias("text"))
    ).mapInArrow(count_partition, "token binary, count bigint")
    return counts.groupBy("token").agg(F.sum("count").alias("count"))


def collect_frequent_tokens(lexicon: DataFrame, max_tokens: int) -> pa.Table:
    """Collect up to ``max_tokens`` of the most frequent short tokens from a materialized lexicon.

    The count threshold comes from a histogram of a few hundred buckets, which avoids a single-task sort.
    """
    short_tokens = lexicon.where(length("token") <= FREQUENT_TOKEN_BYTES)
    count_bucket = floor(8 * log2("count"))
    n_tokens = 0
    for bucket, bucket_size in sorted(
        short_tokens.groupBy(count_bucket).agg(count("*")).collect(), reverse=True
    ):
        n_tokens += bucket_size
        if n_tokens > max_tokens:
            return short_tokens.where(count_bucket > bucket).toArrow()
    return short_tokens.toArrow()


def lookup_token_indices(tokens: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each token in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()


def sum_over_tokens(
    docs: DataFrame,
    tokenize: Splitter,
    lexicon: DataFrame,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Return each row's ``doc_id``, the sum of each lexicon value column over its tokens, and its measures.

    The lexicon should be materialized. Sums and measures are doubles, and tokens missing from the lexicon
    contribute 0. Rows are keyed by both id and text, so ids may be null or duplicated.
    """
    value_columns = [name for name in lexicon.columns if name not in ("token", "count")]
    frequencies = _compute_term_frequencies(
        docs,
        tokenize,
        collect_frequent_tokens(lexicon, FREQUENT_TOKENS),
        value_columns,
        measures,
    )
    joined = frequencies.join(lexicon.drop("count").hint("merge"), "token", "left")

    n_copies = count("subtotals")
    totals = {
        name: F.max(col("subtotals")[i])
        for i, name in enumerate([*value_columns, *measures])
    }
    for name in value_columns:
        totals[name] += coalesce(F.sum(col("frequency") * col(name)), lit(0)) / n_copies
    doc_totals = joined.groupBy("doc_id", "text_hash").agg(
        n_copies.alias("copies"), *(total.alias(name) for name, total in totals.items())
    )
    return repeat_rows(
        materialize(doc_totals.drop("text_hash"), "token-sums").rows, "copies"
    )


def _compute_term_frequencies(
    docs: DataFrame,
    tokenize: Splitter,
    frequent_lexicon: pa.Table,
    value_columns: list[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Return each document's ``frequency`` per rare ``token``, plus one row with its ``subtotals``.

    The subtotals are the sums over the frequent tokens, followed by the measures. That row uses the
    text hash as a placeholder token, with frequency 0, to avoid skew on the join key.
    """
    frequent_tokens = frequent_lexicon["token"].cast(pa.binary()).combine_chunks()
    frequent_values = [frequent_lexicon[name].to_numpy() for name in value_columns]

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = tokenize(batch["text"])
        encoded = tokens.values.dictionary_encode()
        pairs, frequency = np.unique(
            tokens.owners() << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        doc_indices = pairs >> 32
        token_ids = pairs & 0xFFFFFFFF
        lexicon_indices = np.full(len(encoded.dictionary) + 1, -1)
        lexicon_indices[lookup_token_indices(frequent_tokens, encoded.dictionary)] = (
            np.arange(len(frequent_tokens))
        )
        lexicon_indices = lexicon_indices[token_ids]
        frequent = np.flatnonzero(lexicon_indices >= 0)
        rare = np.flatnonzero(lexicon_indices < 0)

        columns = [
            np.bincount(
                doc_indices[frequent],
                frequency[frequent] * v[lexicon_indices[frequent]],
                len(batch),
            )
            for v in frequent_values
        ]
        columns += [
            measure(RaggedArray(encoded, tokens.bounds))
            for measure in measures.values()
        ]
        subtotals = RaggedArray.of_sizes(
            np.stack(columns, 1, dtype=float).ravel(), [len(columns)] * len(batch)
        ).to_lists()
        placeholder_tokens = RaggedArray(
            batch["text_hash"].to_numpy(), np.arange(len(batch) + 1)
        ).to_strings()

        keys = batch.select(["doc_id", "text_hash"])
        column_names = [*keys.column_names, "token", "frequency", "subtotals"]
        yield pa.record_batch(
            [
                *keys.columns,
                placeholder_tokens,
                np.zeros(len(batch), np.int64),
                subtotals,
            ],
            column_names,
        )
        rare_columns = [
            encoded.dictionary.take(token_ids[rare]),
            frequency[rare],
            pa.nulls(len(rare), subtotals.type),
        ]
        yield pa.record_batch(
            [*keys.take(doc_indices[rare]).columns, *rare_columns], column_names
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_text_slices(batch["text"]):
                yield from process_batch(batch[part])

    texts = repartition_if_small(
        docs.select("doc_id", readable("text").alias("text"))
    ).withColumn("text_hash", xxhash64("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_hash bigint, token binary, frequency bigint, subtotals array<double>"
    return texts.mapInArrow(process_partition, schema)
