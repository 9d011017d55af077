"""Build small DataFrames for job reports and metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_report_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, using Arrow so that reading it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_metrics_df(
    spark: SparkSession, metrics: Mapping[str, Any], schema: str
) -> DataFrame:
    """Create a single-row DataFrame of the metrics named in a DDL schema."""
    return create_report_df(
        spark, [[metrics[name] for name in StructType.fromDDL(schema).names]], schema
    )
