"""Periodic refresh pipeline: enrich the feed, upsert it into the history and retrain the model."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

from rooftree.config import JobConfig
from rooftree.plans.etl import enrich_table
from rooftree.plans.outcome import JobResult, report_job_result
from rooftree.plans.training import train_table
from rooftree.plans.update import upsert_table
from rooftree.sources.filesystem import read_record, write_record
from rooftree.sources.objects import fingerprint


def run_refresh(
    spark: SparkSession, config: JobConfig, output: str | None = None
) -> JobResult:
    """Write the ``enriched`` table, the ``merged`` table and the ``model`` under ``output``.

    Each stage reads the previous stage's output and writes a checkpoint on completion. Later runs
    skip a stage whose checkpoint still matches its inputs, output and settings, so an interrupted
    run resumes where it stopped, and partial or stale output is rebuilt.

    Returns the merged table and the metrics from all stages.
    """
    root = (output or config.path("refresh")).rstrip("/")
    feed, locations, history = map(
        config.table, ("houses", "locations", "house_history")
    )
    runner = _StageRunner(spark, f"{root}/_stages")
    enriched_path = runner.run(
        "enrich", enrich_table, [feed, locations], f"{root}/enriched"
    )
    merged_path = runner.run(
        "merge", upsert_table, [history, enriched_path], f"{root}/merged"
    )
    runner.run(
        "train",
        train_table,
        [merged_path],
        f"{root}/model",
        seed=config.seed,
        strict=config.strict,
    )
    return report_job_result(
        "refresh",
        spark.read.parquet(merged_path),
        **runner.figures,
        skipped=runner.skipped,
    )


class _StageRunner:
    """Runs incomplete or stale stages and stores a checkpoint for each in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self.figures: dict[str, Any] = {}
        self.skipped: list[str] = []

    def run(
        self,
        name: str,
        job: Callable[..., JobResult],
        inputs: Sequence[str],
        output: str,
        **settings: Any,
    ) -> str:
        """Run the job unless its checkpoint matches the current inputs, output and settings. Return ``output``."""
        spark = self._spark
        checkpoint_path = f"{self._folder}/{name}.json"
        signature = {"inputs": fingerprint(spark, inputs), **settings}
        checkpoint = read_record(spark, checkpoint_path)
        if (
            checkpoint
            and checkpoint["given"] == signature
            and checkpoint["output"] == fingerprint(spark, [output])
        ):
            self.skipped.append(name)
        else:
            metrics = job(spark, *inputs, output, **settings).figures
            checkpoint = {
                "given": signature,
                "output": fingerprint(spark, [output]),
                "figures": metrics,
            }
            write_record(spark, checkpoint_path, checkpoint)
        self.figures.update(checkpoint["figures"])
        return output
