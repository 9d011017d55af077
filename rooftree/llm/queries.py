"""Queries that run the operators with production settings on a directory of tables.

``documents`` has ``doc_id``, ``text`` and ``source``; ``labels`` has the ``quality`` of some documents;
``pages`` has ``page_id``, ``url`` and ``html``. The DuckDB SQL reproduces the columns that SQL can express.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2

from rooftree.llm.bpe import encode_documents, read_ranks
from rooftree.llm.class_model import fit_class_model
from rooftree.llm.line_quality import fit_line_model, score_quality
from rooftree.llm.mixing import assign_cyclic_weights, plan_mix
from rooftree.llm.near_duplicates import classify_duplicates
from rooftree.llm.pretokens import resolve_vocabulary_path
from rooftree.llm.token_counts import count_tokens
from rooftree.llm.url_filter import classify_urls
from rooftree.sources.reports import create_report_df
from rooftree.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512

WEIGHT_CYCLE = (1, 2, 3)

N_FOLDS = 7
HELD_OUT_FOLD = 2

# Host, path and verdict of each URL rule.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether deduplication keeps it."""
    return classify_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "kept"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    rules = create_report_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT row_number() OVER () AS row_no, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule_host || rule_path) DESC) = 1
"""


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(
        docs, read_ranks(resolve_vocabulary_path(RANKS_FILE)), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a class-based language model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model = fit_class_model(docs.where(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and BPE token counts, and whether it exceeds ``CONTEXT_TOKENS``."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(TOKENIZER_FILE),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, its content ratio, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_line_model(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).drop("text", "content_lines")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document adds to a corpus-sized mix, with source weights cycling 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
