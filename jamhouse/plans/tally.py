"""Accepted and rejected row counts for a pipeline stage."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowCounts:
    kept: int
    refused: dict[str, int]

    @property
    def read(self) -> int:
        return self.kept + sum(self.refused.values())


def log_row_counts(validated_df: DataFrame, stage_name: str) -> RowCounts:
    """Count rows by rejection ``reason``, which is null for accepted rows, and log the counts."""
    counts_by_reason = dict(validated_df.groupBy("reason").count().collect())
    row_counts = RowCounts(counts_by_reason.pop(None, 0), counts_by_reason)
    log.info(
        "%s: kept %d of %d, refused %s",
        stage_name,
        row_counts.kept,
        row_counts.read,
        row_counts.refused or "none",
    )
    return row_counts
