"""Batch jobs that read source tables and write outputs. Each can be rerun and returns a report."""

from __future__ import annotations

import logging
from typing import Any

Report = dict[str, Any]
"""Summary counts and metrics for a job run, suitable for logging or JSON output."""


def log_report(job_name: str, **metrics: Any) -> Report:
    """Log and return the metrics for a completed run."""
    logging.getLogger(__name__).info("%s: %s", job_name, metrics)
    return metrics
