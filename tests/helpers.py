"""Shared helpers for building test data and inspecting results."""

from __future__ import annotations

import hashlib
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Synthetic typeface: each glyph bitmap is a hash of its symbol, and the space is blank.
TYPEFACE = {" ": 0} | {
    symbol: int.from_bytes(hashlib.sha256(symbol.encode()).digest()[:8], signed=True)
    for symbol in "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789Ä€"
}


def collect_multiset(df: DataFrame) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(map(tuple, df.collect()))


def as_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a DataFrame to pandas. Integer columns with nulls become floats."""
    return df.toArrow().to_pandas()


def stored(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read a Parquet table with pandas, bypassing Spark."""
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def get_input_folders(df: DataFrame) -> set[str]:
    """Return the parent directory names of the DataFrame's input files."""
    return {Path(file).parent.name for file in df.inputFiles()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def count_records_written(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_records_written(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_records_written(node.plan())
        n_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return n_records + sum(
            count_records_written(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.toArrow()
    return count_records_written(df._jdf.queryExecution().executedPlan())


def root_mean_square(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def write_files(root: Path, contents: dict[str, str | bytes]) -> str:
    """Write files under ``root`` and return its path."""
    for key, content in contents.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def render_bitmap(*lines: str, margin: int = 0) -> bytes:
    """Render the lines in ``TYPEFACE`` as a PBM bitmap, with a black margin on the right and bottom."""
    n_columns = max(map(len, lines))
    margin_byte = b"\xff" if margin else b""
    pixels = b"".join(
        bytes(
            TYPEFACE[symbol].to_bytes(8, signed=True)[y]
            for symbol in line.ljust(n_columns)
        )
        + margin_byte
        for line in lines
        for y in range(8)
    )
    header = f"P4\n{8 * n_columns + margin} {8 * len(lines) + margin}\n"
    return header.encode() + pixels + margin_byte * (n_columns + 1) * margin


def reference_upsert(target_rows: list[tuple], updates: list[tuple]) -> list[tuple]:
    """Upsert rows keyed on the first column, as a pure Python reference implementation."""
    updated_keys = {row[0] for row in updates} - {None}
    return [*{row for row in target_rows if row[0] not in updated_keys}, *updates]
