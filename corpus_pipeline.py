"""From raw documents to token ids: filter by quality, drop near duplicates, mix the sources, encode.

Each stage takes the session, the documents that the stage before it kept, and the folder of the tables.
All but the last return the columns that they were given. Null and empty texts go in the first stage, and
repeated rows in the second; a null source is a source of its own; an empty table stays empty.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rooftree.config import build_session
from rooftree.llm.bpe import encode_documents, read_ranks
from rooftree.llm.line_quality import drop_low_quality, fit_line_model
from rooftree.llm.mixing import assign_cyclic_weights, mix_sources
from rooftree.llm.near_duplicates import drop_near_duplicates
from rooftree.llm.pretokens import resolve_vocabulary_path
from rooftree.llm.queries import RANKS_FILE, WEIGHT_CYCLE
from rooftree.sources.filesystem import ensure_no_path_overlap, exists
from rooftree.sources.scratch import materialize
from rooftree.sources.tables import observe_row_count, get_observed_count, read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are mostly content, using a line model trained on the labelled data in ``sf_dir``."""
    model = fit_line_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights, emitting each zero to three times."""
    return mix_sources(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with its token ``ids`` and ``n_tokens``."""
    return encode_documents(docs, read_ranks(resolve_vocabulary_path(RANKS_FILE))).drop(
        "text"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("mix_sources", mix),
    ("bpe_encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name).rows
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the result as a new Parquet table."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="where to write the encoded documents; it must not exist yet"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    ensure_no_path_overlap(spark, args.output, [args.tables])
    if exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    encoded_df, observation = observe_row_count(run(spark, args.tables))
    encoded_df.write.parquet(args.output)
    print(f"{get_observed_count(observation) or 0} documents written")


if __name__ == "__main__":
    main()
