"""Track which landed reading files the daily load has yet to process.

Files are identified by path, size and modification time, so late-arriving or replaced files count as new regardless
of their readings' timestamps. A file is marked as processed only after its facts are committed, so files from an
interrupted run are picked up by the next one.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from jamhouse.operators.joins import lookup
from jamhouse.plans.ingest.measure_files import LINES
from jamhouse.plans.ingest.measures import READINGS, staged_readings_table
from jamhouse.sources.tables import Table
from jamhouse.sources.warehouse import STAGING, Warehouse


def _claimed_files_table(warehouse: Warehouse) -> Table:
    return warehouse.table(STAGING, "fichiers_en_cours")


def _processed_files_table(warehouse: Warehouse) -> Table:
    return warehouse.table(STAGING, "fichiers_charges")


def unmatched_readings_table(warehouse: Warehouse) -> Table:
    """Return the table of valid readings whose segment has not yet appeared in any road extract."""
    return warehouse.table(STAGING, "lectures_en_attente")


def rejection_history_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table of a stage's rejected rows from all completed runs. The quarantine holds only the latest run."""
    return warehouse.table(STAGING, f"historique_rejets_{name}")


def claim_pending_readings(
    warehouse: Warehouse, landed: DataFrame, segments: DataFrame
) -> DataFrame:
    """Claim the unprocessed input files of ``landed``.

    Returns their readings, plus any previously unmatched readings whose segment now exists.
    """
    spark = warehouse.spark
    claimed = _claimed_files_table(warehouse)
    file_metadata = (
        spark.read.format("binaryFile")
        .load(list(map(unquote, landed.inputFiles())))
        .drop("content")
    )
    claimed.replace(
        file_metadata.exceptAll(
            _processed_files_table(warehouse).create(file_metadata.schema).read()
        )
    )
    new_readings = spark.read.schema(landed.schema).parquet(
        *(file.path for file in claimed.read().collect())
    )

    unmatched = unmatched_readings_table(warehouse)
    if not unmatched.exists():
        return new_readings
    codes = segments.select("code_segment")
    return new_readings.unionByName(
        lookup(unmatched.read(), codes, "code_segment", "left_semi", by="reading_id")
    )


def mark_files_processed(warehouse: Warehouse) -> None:
    """Mark the claimed files as processed, archive their rejected rows and update unmatched readings. Idempotent."""
    for name in (READINGS, LINES):
        _append_idempotent(
            rejection_history_table(warehouse, name), warehouse.quarantine(name)
        )

    rejected = (
        warehouse.quarantine(READINGS).read().where("reason = 'segment'").drop("reason")
    )
    unmatched = unmatched_readings_table(warehouse).create(rejected.schema)
    not_retried = unmatched.read().join(
        staged_readings_table(warehouse).read().select("reading_id"),
        "reading_id",
        "left_anti",
    )
    unmatched.replace(not_retried.unionByName(rejected))
    _append_idempotent(
        _processed_files_table(warehouse), _claimed_files_table(warehouse)
    )


def _append_idempotent(target: Table, source: Table) -> None:
    version = source.version().number
    if target.version().notes.get("source_version") != version:
        target.append(source.read(), source_version=version)
