"""Incremental refresh of derived tables, rebuilding only stale partitions.

A *fingerprint* identifies all inputs of one partition. Fingerprints are committed together with the derived table, in
its ``stamps`` note, so the next refresh recovers from an interrupted one. They are tracked per partition, never per row.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, xxhash64

from jamhouse.sources.tables import Table, is_clustered, partition_of

Fingerprints = Mapping[str, str]


def compute_file_fingerprints(table: Table) -> Fingerprints:
    """Hash each partition's folder list. Any append, update or delete in a partition changes its fingerprint.

    Compaction changes no rows. If it records ``stamps_before``, those fingerprints apply until the partition's next write.
    """
    version = table.version()
    folders_by_partition = defaultdict(list)
    for folder in sorted(version.folders):
        folders_by_partition[partition_of(folder)].append(folder)
    fingerprints = {
        name: hashlib.sha256(" ".join(folders).encode()).hexdigest()[:16]
        for name, folders in folders_by_partition.items()
    }
    compacted = {
        name
        for name, folders in folders_by_partition.items()
        if all(map(is_clustered, folders))
    }
    return fingerprints | {
        name: fingerprint
        for name, fingerprint in version.notes.get("stamps_before", {}).items()
        if name in compacted
    }


def compute_member_fingerprints(
    usage_df: DataFrame, partition_col: str, dimension_df: DataFrame, key: str
) -> Fingerprints:
    """For each partition, hash the rows of ``dimension_df`` that it references in ``usage_df``.

    Inserting, updating or deleting a dimension row therefore invalidates only the partitions that reference it.
    """
    row_hashes_df = dimension_df.select(
        key, xxhash64(to_json(struct("*"))).cast("decimal(28, 0)").alias("digest")
    )
    referenced_df = (
        usage_df.select(col(partition_col).cast("string"), key)
        .distinct()
        .join(row_hashes_df, key)
    )
    return dict(
        referenced_df.groupBy(partition_col)
        .agg(F.sum("digest").cast("string"))
        .collect()
    )


def combine_fingerprints(primary: Fingerprints, *others: Fingerprints) -> Fingerprints:
    """Return a fingerprint for each partition in ``primary`` that changes when any of its input fingerprints does."""
    return {
        name: " ".join([fingerprint, *(other.get(name, "") for other in others)])
        for name, fingerprint in primary.items()
    }


def find_stale_partitions(table: Table, fingerprints: Fingerprints) -> list[str]:
    """Return the partitions that are missing, were built with a different fingerprint, or should no longer exist."""
    stored_fingerprints = dict.fromkeys(table.partitions()) | table.version().notes.get(
        "stamps", {}
    )
    return sorted(
        {name for name, _ in stored_fingerprints.items() ^ fingerprints.items()}
    )


def refresh_stale_partitions(
    table: Table, fingerprints: Fingerprints, build_fn: Callable[[list[str]], DataFrame]
) -> list[str]:
    """Atomically replace the stale partitions with the output of ``build_fn`` and return their names."""
    stale_partitions = find_stale_partitions(table, fingerprints)
    if stale_partitions or not table.exists():
        table.replace_partitions(
            build_fn(stale_partitions), stale_partitions, stamps=dict(fingerprints)
        )
    return stale_partitions


def rebuild(table: Table, df: DataFrame) -> None:
    """Overwrite the table with ``df``. The next :func:`refresh_stale_partitions` treats every partition as stale."""
    table.replace(df, stamps={})
