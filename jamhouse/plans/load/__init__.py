"""Star schema loads. Every load is idempotent: it inserts only rows that are not already stored."""
