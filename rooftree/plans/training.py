"""Model jobs: train and evaluate the random forest price model, and score tables with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rooftree.config import DEFAULT_SEED, JobConfig
from rooftree.functions.numbers import parse_decimal
from rooftree.models.evaluation import holdout_predictions, train_and_test
from rooftree.models.features import screen, with_feature_vector
from rooftree.models.price_model import ForestConfig, PriceModel
from rooftree.operators.sizing import repartition_if_small
from rooftree.plans.outcome import JobResult, report_job_result
from rooftree.schema import FEATURES, LABEL, MERGED_FILES
from rooftree.sources.csv_files import read_csv
from rooftree.sources.filesystem import ensure_no_path_overlap
from rooftree.sources.tables import write_table

N_EXAMPLES = 5


def run_training(
    spark: SparkSession,
    config: JobConfig,
    output: str | None = None,
    listings: str | None = None,
    by_header: bool = False,
) -> JobResult:
    """Train and evaluate on a 60/40 split of the bucket's merged CSV directory, or of the object key ``listings``.

    Records whose features or price do not parse as decimals are dropped and counted, or fail the job in
    strict mode. Returns the test set predictions. The model is saved if ``output`` is set.
    """
    files = MERGED_FILES.at(listings)
    if output:
        ensure_no_path_overlap(spark, output, [files.under(config.bucket)])
    records = read_csv(spark, config.bucket, files, by_header)
    parsed_df = records.select(
        *(parse_decimal(col(name)).alias(name) for name in (*FEATURES, LABEL))
    )
    return _train(parsed_df, output, config.seed, config.strict)


def train_table(
    spark: SparkSession,
    table: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> JobResult:
    """Train and evaluate as in ``run_training``, using the Parquet table at the given path."""
    if output:
        ensure_no_path_overlap(spark, output, [table])
    return _train(
        spark.read.parquet(table).select(*FEATURES, LABEL), output, seed, strict
    )


def _train(df: DataFrame, output: str | None, seed: int, strict: bool) -> JobResult:
    evaluation = train_and_test(df, ForestConfig(seed=seed), strict)
    if output:
        evaluation.model.save(output)
    return report_job_result(
        "train",
        evaluation.tested,
        n_records=evaluation.n_dropped + evaluation.n_train + evaluation.n_test,
        n_dropped=evaluation.n_dropped,
        n_train=evaluation.n_train,
        n_test=evaluation.n_test,
        price_sd=evaluation.price_sd,
        rmse=evaluation.rmse,
        examples=[
            row.asDict()
            for row in evaluation.tested.select(*FEATURES, LABEL, "prediction").take(
                N_EXAMPLES
            )
        ],
    )


def build_features(spark: SparkSession, table: str, strict: bool = False) -> JobResult:
    """Return ``id``, ``features`` and ``label`` for a table's valid rows, and report the dropped row count."""
    validated = screen(
        spark.read.parquet(table).select("id", *FEATURES, LABEL), strict=strict
    )
    features_df = with_feature_vector(validated.rows).select("id", "features", "label")
    return report_job_result(
        "features", features_df, n_rows=validated.n_rows, n_dropped=validated.n_dropped
    )


def predict_holdout(
    spark: SparkSession, table: str, seed: int = DEFAULT_SEED, strict: bool = False
) -> JobResult:
    """Return a table's valid rows with their split (``side``) and ``prediction``, and report the dropped row count."""
    scored = holdout_predictions(
        spark.read.parquet(table).select("id", *FEATURES, LABEL),
        ForestConfig(seed=seed),
        strict,
    )
    return report_job_result(
        "holdout", scored.rows, n_rows=scored.n_rows, n_dropped=scored.n_dropped
    )


def score_table(
    spark: SparkSession, model_path: str, table: str, output: str
) -> JobResult:
    """Score a table with a saved model and write its rows with a ``prediction`` column."""
    ensure_no_path_overlap(spark, output, [model_path, table])
    scored = write_table(
        PriceModel.load(model_path).score(
            repartition_if_small(spark.read.parquet(table))
        ),
        output,
    )
    return report_job_result("score", scored.rows, n_rows=scored.n_rows)
