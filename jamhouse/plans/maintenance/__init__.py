"""Table maintenance: partitioning, compaction, incremental updates and deduplication."""
