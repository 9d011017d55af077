"""A class-based bigram language model (Brown et al., 1992), for scoring documents by perplexity.

A token's probability is P(class | previous class) * P(token | class). Both factors use add-one smoothing,
and each class reserves one pseudo-count for out-of-vocabulary words.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, struct, xxhash64, zeroifnull

from rooftree.llm.lexicon import count_distinct_tokens, sum_over_tokens
from rooftree.llm.ragged import RaggedArray
from rooftree.llm.word_classes import ClusteringConfig, WordClasses, cluster_words
from rooftree.llm.word_units import build_joined_bigrams, needs_join, split_tokens
from rooftree.operators.joins import join_many_to_one
from rooftree.sources.scratch import materialize


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: the materialized ``count`` per training ``token``, word classes and class vocabulary sizes."""

    word_counts: DataFrame
    classes: WordClasses
    class_vocabularies: np.ndarray

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.classes.bigrams.sum())

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Score each row's full ``text`` and return the metrics with its ``doc_id``.

        ``n_tokens`` counts the words plus one end-of-text token, and ``n_known`` those seen in training.
        ``score`` is the text's log10 probability, from which ``perplexity`` is derived. ``base_score`` is the
        log10 probability under an add-one unigram model, a baseline for measuring the gain from the classes.

        A null or empty text has only the end-of-text token. Duplicate rows, and rows with null or duplicate
        ids, each get their own result. Other columns are ignored.
        """
        in_memory_classes = self.classes.held
        log_factors = self._log_shares()

        def compute_class_scores(tokens: RaggedArray) -> np.ndarray:
            class_ids, unresolved = in_memory_classes.of(tokens.values)
            bigram_scores = np.where(
                needs_join(unresolved), 0, log_factors[np.roll(class_ids, 1), class_ids]
            )
            return np.add.reduceat(bigram_scores, tokens.bounds[:-1])

        lexicon_df = self.word_counts.withColumns(
            {"word_score": F.log10(col("count") + 1), "n_known": lit(1)}
        )
        # Ids may be null or duplicated, so join the partial scores on a composite key of id and text hash.
        keyed_df = docs_df.select(
            struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc_id"),
            "text",
        )
        totals_df = sum_over_tokens(
            keyed_df,
            split_tokens,
            lexicon_df,
            {"class_score": compute_class_scores, "n_tokens": RaggedArray.sizes},
        )
        if in_memory_classes.units.n_stored:
            totals_df = join_many_to_one(
                totals_df, self._joined_scores(keyed_df), ["doc_id"], "left"
            )
            totals_df = totals_df.withColumn(
                "class_score", col("class_score") + zeroifnull("joined_score")
            )
        n_tokens = col("n_tokens")
        score = col("word_score") + col("class_score")
        log_total = log10(self.n_tokens + int(self.class_vocabularies.sum()) + 1)
        return totals_df.select(
            "doc_id.doc_id",
            n_tokens.cast("bigint"),
            col("n_known").cast("bigint"),
            (col("word_score") - n_tokens * log_total).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
        )

    def _joined_scores(self, docs_df: DataFrame) -> DataFrame:
        """Return the ``joined_score`` per ``doc_id`` for the bigrams that ``score`` cannot resolve without a join."""
        log_factors = self._log_shares()

        @arrow_udf("double")
        def lookup_log_factor(
            prev_class: pa.Array, current_class: pa.Array
        ) -> pa.Array:
            return pa.array(
                log_factors[prev_class.to_numpy(), current_class.to_numpy()]
            )

        bigrams_df = build_joined_bigrams(
            docs_df, self.classes.held.of, self.classes.stored
        ).distinct()
        bigram_scores_df = bigrams_df.select(
            "doc_id", lookup_log_factor("first", "second").alias("share")
        )
        return bigram_scores_df.groupBy("doc_id").agg(
            F.sum("share").alias("joined_score")
        )

    def _log_shares(self) -> np.ndarray:
        """Return log10(token probability / (token count + 1)), indexed by previous class and current class."""
        smoothed_counts = self.classes.bigrams + 1
        transitions = smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        return np.log10(
            transitions
            / (self.classes.bigrams.sum(axis=0) + self.class_vocabularies + 1)
        )


def fit_class_model(
    docs_df: DataFrame, config: ClusteringConfig = ClusteringConfig()
) -> ClassModel:
    """Fit the model on the full ``text`` of every row, including duplicates. Null is treated as empty.

    Word counts have no minimum frequency cutoff. If the input is empty, all classes are equally likely.
    """
    word_counts_df = materialize(
        count_distinct_tokens(docs_df, split_tokens), "word-counts"
    ).rows
    classes = cluster_words(docs_df, word_counts_df, config)
    vocab_sizes = dict(classes.of(word_counts_df).groupBy("class").count().collect())
    return ClassModel(
        word_counts_df,
        classes,
        np.array(
            [vocab_sizes.get(class_id, 0) for class_id in range(config.n_classes)]
        ),
    )
