"""Retention and cleanup of files left behind by compaction, refreshes and failed writes.

A file is *obsolete* once no current table version references it, and *expired* once it has been obsolete for the full
retention period. Until then, a reader that started on an earlier version may still need it.

The library only deletes files written by the current run, such as the unpartitioned copy made when adopting a table or
versions superseded by a long-running application. Files from earlier runs are measured and listed for the storage
administrator to delete.
"""

import logging
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from jamhouse.operators.conform import union_all
from jamhouse.plans.maintenance.ranges import compact, add_range_columns
from jamhouse.plans.reporting.marts import MARTS, summarise_mart, update_marts
from jamhouse.session import run_concurrently, written
from jamhouse.sources.folders import Folder
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.tables import Table
from jamhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class StorageUsage(NamedTuple):
    """A table's storage usage in bytes. ``stored`` includes ``obsolete``, which includes ``expired``."""

    stored: int
    obsolete: int
    expired: int


def find_expired_folders(table: Table, retention: timedelta) -> list[str]:
    """Return the paths not referenced by the current version or any version superseded within the retention period."""
    return table.unused_folders(
        since=datetime.now(timezone.utc) - retention if retention else None
    )


def get_storage_usage(table: Table, retention: timedelta) -> StorageUsage:
    folder = Folder(table.spark, table.path)
    path_groups = (
        folder.names("write=*"),
        table.unused_folders(),
        find_expired_folders(table, retention),
    )
    return StorageUsage(
        *(
            sum(folder.size(_relative_path(table, path)) for path in paths)
            for paths in path_groups
        )
    )


def reclaim(warehouse: Warehouse, retention: timedelta) -> dict[str, int]:
    """Delete the expired folders written by this run and return the bytes freed per table.

    Table versions are not modified, so an interrupted cleanup leaves every table readable and can be rerun. Like any
    writer, this must not overlap with a write that takes longer than the retention period.
    """
    bytes_freed = {}
    for name, table in warehouse.stored_tables().items():
        folder, bytes_freed[name] = Folder(warehouse.spark, table.path), 0
        for expired_path in filter(
            folder.is_own,
            (
                _relative_path(table, path)
                for path in find_expired_folders(table, retention)
            ),
        ):
            size = folder.size(expired_path)
            folder.remove_own(expired_path)
            bytes_freed[name] += size
        if bytes_freed[name]:
            log.info("Freed %d bytes of %s", bytes_freed[name], name)
    return bytes_freed


def _relative_path(table: Table, path: str) -> str:
    return path.removeprefix(f"{table.path}/")


def _count_table_contents(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the row count and underlying fact count for the fact table and each mart."""
    fact_counts = warehouse.facts.read().agg(
        count("*").alias("nb_rows"), count("*").alias("nb_faits")
    )
    return {"fait_trafic": fact_counts} | {
        mart.name: summarise_mart(warehouse, mart).select(fact_counts.columns)
        for mart in MARTS
    }


def reclaim_warehouse_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and refresh a new warehouse, then report storage usage after cleanups with one-day and zero retention."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.new(spark)
    run_concurrently(
        spark,
        lambda: warehouse.facts.replace(add_range_columns(inputs.facts)),
        lambda: warehouse.places.replace(inputs.places),
        lambda: warehouse.events.replace(inputs.events),
    )
    compact(warehouse.facts)
    for _ in range(2):
        update_marts(warehouse)

    def reclaim_and_report(step: str, retention: timedelta) -> DataFrame:
        bytes_freed = reclaim(warehouse, retention)
        tables = warehouse.stored_tables()
        reports = []
        for name, counts in _count_table_contents(warehouse).items():
            usage = get_storage_usage(tables[name], retention)
            sizes = {
                "nb_bytes": usage.stored,
                "nb_bytes_obsoletes": usage.obsolete,
                "nb_bytes_liberes": bytes_freed[name],
            }
            size_columns = (
                lit(size).cast("long").alias(column) for column, size in sizes.items()
            )
            reports.append(
                counts.select(
                    lit(step).alias("etape"),
                    lit(name).alias("table_name"),
                    "*",
                    *size_columns,
                )
            )
        return written(union_all(*reports))

    return union_all(
        reclaim_and_report("retenu", timedelta(days=1)),
        reclaim_and_report("libere", timedelta(0)),
    )
