"""Read and write typed Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count


@dataclass(frozen=True)
class Written:
    """The result of a write: the output path, a DataFrame that reads from it, and the row count."""

    path: str
    rows: DataFrame
    n_rows: int


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table in ``data_dir``. It may be a single file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by name, in the order given."""
    return {name: read_table(spark, data_dir, name) for name in names}


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation whose ``n_rows`` metric counts rows as they are written."""
    observation = Observation()
    return df.observe(observation, count("*").alias("n_rows")), observation


def get_observed_count(observation: Observation) -> int | None:
    """Return the count from ``observe_row_count``, or ``None`` if Spark optimized away the observed plan."""
    try:
        return observation.get.get("n_rows")
    except Py4JJavaError:
        return None


def write_table(df: DataFrame, path: str) -> Written:
    """Write a Parquet table, overwriting any existing output."""
    observed_df, observation = observe_row_count(df)
    observed_df.write.mode("overwrite").parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return Written(path, written_df, observation.get["n_rows"])
