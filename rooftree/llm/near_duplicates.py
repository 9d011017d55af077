"""Clustering and deduplication of exact and near-duplicate documents.

Identical texts are first collapsed into one node. Nodes that share an Order MinHash signature form
candidate pairs, which are verified by banded alignment. Each connected component of the verified pairs
is a cluster. Only texts that share a signature with another text are aligned or materialized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from rooftree.llm.candidates import (
    SWEEPS,
    filter_multi_cluster_buckets,
    filter_unresolved_members,
    generate_candidate_pairs,
)
from rooftree.llm.columns import or_empty, unique_column_name
from rooftree.llm.graphs import ROOTS_SCHEMA, merge_components, map_to_roots
from rooftree.llm.order_minhash import OrderMinHash
from rooftree.operators.joins import join_many_to_one
from rooftree.operators.sizing import repartition_if_small
from rooftree.sources.reports import create_report_df
from rooftree.sources.scratch import materialize


def classify_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` in each row's cluster, and ``kept``, which flags the canonical record.

    A text shorter than a shingle is treated as a single shingle, so it only matches the same words. All
    null, empty and blank texts form one cluster. Clustering is by text, so ids may be null or duplicated;
    null ids sort last, and ties are broken by text digest. Rows with the same id and text get the same
    result. Input columns are preserved unless an output column has the same name.
    """
    df, canonical_col = _with_canonical_record(docs, method)
    is_singleton = isnull(canonical_col)
    class_id = when(is_singleton, col("doc_id")).otherwise(col(canonical_col)["doc_id"])
    return df.withColumns(
        {"class_id": class_id, "kept": is_singleton | _is_canonical(canonical_col)}
    ).drop(canonical_col)


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return exactly one unchanged row per cluster: the record that ``classify_duplicates`` marks as ``kept``."""
    df, canonical_col = _with_canonical_record(docs, method)
    canonical_records = df.where(
        isnotnull(canonical_col) & _is_canonical(canonical_col)
    ).dropDuplicates([canonical_col])
    return (
        df.where(isnull(canonical_col))
        .unionByName(canonical_records)
        .drop(canonical_col)
    )


def _text_digest() -> Column:
    return unhex(substring(sha2(or_empty("text"), 256), 1, 32))


def _is_canonical(canonical_col: str) -> Column:
    return col(canonical_col)["has_this_text"] & col(canonical_col)[
        "doc_id"
    ].eqNullSafe(col("doc_id"))


def _with_canonical_record(
    docs: DataFrame, method: OrderMinHash
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a column describing each row's canonical record (null for singletons), and its name."""
    texts = _distinct_texts(docs, method)
    assignments = texts.select("digest", "doc_id", "n_rows", col("node").alias("root"))
    assignments = materialize(
        map_to_roots(
            assignments, "root", _find_connected_components(docs, texts, method)
        ),
        "classes",
    ).rows
    first_record = F.min(struct(isnull("doc_id"), "doc_id", "digest"))
    clusters = assignments.groupBy("root").agg(
        first_record.alias("first"), F.sum("n_rows").alias("size")
    )
    duplicates = assignments.join(
        materialize(clusters.where(col("size") > 1), "keepers").rows, "root"
    )

    digest_col = unique_column_name(docs, "digest")
    canonical_col = unique_column_name(docs, "keeper")
    canonical_struct = struct(
        "root",
        "first.doc_id",
        (col("first.digest") == col("digest")).alias("has_this_text"),
    )
    lookup = duplicates.select(
        col("digest").alias(digest_col), canonical_struct.alias(canonical_col)
    )
    return (
        join_many_to_one(
            docs.withColumn(digest_col, _text_digest()), lookup, [digest_col], "left"
        ).drop(digest_col),
        canonical_col,
    )


def _distinct_texts(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Materialize one row per ``digest``, with its smallest ``doc_id``, ``n_rows``, sketch and a unique ``node``."""
    sketches = repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", _text_digest().alias("digest"), method.sketch("text").alias("sketch")
    )
    texts = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("n_rows"),
        first("sketch").alias("sketch"),
    )
    # xxhash64 is a bijection on 64-bit integers, so node ids are both unique and evenly distributed.
    node_id = xxhash64(monotonically_increasing_id())
    return materialize(
        texts.select("digest", "doc_id", "n_rows", "sketch.*", node_id.alias("node")),
        "sketches",
    ).rows


def _find_connected_components(
    docs: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the ``root`` of each ``node`` that is directly or transitively connected to a smaller node."""
    roots = create_report_df(docs.sparkSession, [], ROOTS_SCHEMA)
    bucketed = texts.select(
        explode("signatures").alias("bucket"), "node", col("node").alias("root")
    )
    members = materialize(filter_multi_cluster_buckets(bucketed), "members").rows
    candidates = materialize(
        texts.drop("signatures").join(members, "node", "left_semi"), "suspects"
    ).rows
    candidate_texts = docs.select(_text_digest().alias("digest"), "text")
    candidate_texts = join_many_to_one(
        candidate_texts, candidates.select("digest", "node"), ["digest"]
    ).select("node", "text")
    candidate_texts = materialize(
        candidate_texts.dropDuplicates(["node"]), "wording"
    ).rows

    for sweep in SWEEPS:
        pairs = materialize(
            generate_candidate_pairs(members, candidates, sweep, method), "pairs"
        )
        edges = (
            materialize(
                _verify_candidate_pairs(pairs.rows, candidate_texts, method), "links"
            )
            if pairs.n_rows
            else pairs
        )
        roots = merge_components(roots, edges)
        if sweep is SWEEPS[-1] or (
            sweep.all_tiles and pairs.rows.where("selected").isEmpty()
        ):
            break
        members = materialize(
            filter_unresolved_members(members, pairs.rows, roots, sweep), "members"
        ).rows
    return roots


def _verify_candidate_pairs(
    pairs: DataFrame, candidate_texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    # The low node can be a hot key. Join it last so Spark sees the true size of skewed partitions and splits them.
    for side in ("high", "low"):
        pairs = pairs.join(
            candidate_texts.toDF(f"{side}_node", f"{side}_text").hint("merge"),
            f"{side}_node",
        )
    return pairs.where(method.confirms("high_text", "low_text")).select("high", "low")
