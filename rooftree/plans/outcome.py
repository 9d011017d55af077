"""Job results and metrics logging."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's main output (``rows``), read back from storage, and its metrics (``figures``)."""

    rows: DataFrame
    figures: dict[str, Any]


def report_job_result(job_name: str, rows: DataFrame, **figures: Any) -> JobResult:
    """Log a completed job's metrics and return them with its output rows."""
    log.info(
        "%s: %s",
        job_name,
        ", ".join(f"{name}={value}" for name, value in figures.items()),
    )
    return JobResult(rows, figures)
