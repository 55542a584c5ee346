"""Joins that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from jamhouse.session import checkpoint

# Hot keys are split into salt buckets, sized so that this many add up to the average number of rows per task.
SALT_BUCKETS_PER_TASK = 32
# Target number of rows from each side per salted key in a many-to-many join.
ROWS_PER_BLOCK = 256
# Bloom filter size in 64-bit words, which bounds its broadcast. Ten million keys give a false positive rate of 1 in 12.
BLOOM_FILTER_WORDS = 2**20


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    by: str,
    measure: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join many ``rows`` to a lookup ``table`` with few rows per key, using an inner, left, semi or anti join.

    The table is broadcast if its size is within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both
    sides are shuffled, and hot keys are salted using the ``by`` column.
    AQE skew join handling alone is not enough: it does not apply when the table is itself an aggregate.

    The size is Spark's estimate from the source files, which is too low after an ``explode`` and far too
    high after a join. For such tables, set ``measure`` to checkpoint the table and measure its size instead.

    Detecting hot keys takes a pass over ``rows``. If they are expensive to compute, pass a cheaper DataFrame with
    a similar key distribution as ``keys_like``, such as the scan that the rows derive from.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    table = checkpoint(table) if measure else table
    if fits_broadcast(table, measure):
        return rows.join(broadcast(table), join_keys, how)
    return salted_join(rows, table, join_keys, how, by, keys_like)


def fits_broadcast(table: DataFrame, measure: bool = False) -> bool:
    size_bytes = _measure_size_bytes(table) if measure else _estimate_size_bytes(table)
    return size_bytes <= _sql_conf(table).autoBroadcastJoinThreshold()


def _sql_conf(rows: DataFrame):
    """Return the session's JVM ``SQLConf``, which exposes parsed configuration values."""
    return rows.sparkSession._jsparkSession.sessionState().conf()


def _estimate_size_bytes(table: DataFrame) -> int:
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _measure_size_bytes(table: DataFrame) -> int:
    """Compute the size as 8 bytes per row and per field, plus string bytes. Assumes a flat schema."""
    string_sizes = [
        zeroifnull(octet_length(name))
        for name, dtype in table.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_sizes, start=lit(8 * (len(table.columns) + 1)))
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: list[str],
    how: str,
    by: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join by salting each hot key in proportion to its frequency and replicating its ``table`` rows for every salt.

    There cannot be more hot keys than salt buckets, so the broadcast list of hot keys is bounded by the task count
    rather than the data size. Keys are identified by hash, so null counts as a key too. Salts are derived from the
    ``by`` column, so they are deterministic across task retries.
    """
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*(col(key).cast(dtypes[key]) for key in join_keys))
    key_counts_df = (
        (rows if keys_like is None else keys_like)
        .groupBy(key_hash.alias("_key"))
        .count()
    )
    key_fraction = col("count") / key_counts_df.agg(F.sum("count")).scalar()
    num_buckets = SALT_BUCKETS_PER_TASK * _sql_conf(rows).numShufflePartitions()
    hot_keys_df = checkpoint(
        key_counts_df.select(
            "_key", ceil(key_fraction * num_buckets).alias("_salts")
        ).where("_salts > 1")
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts_df = df.withColumn("_key", key_hash).join(
            broadcast(hot_keys_df), "_key", "left"
        )
        return with_salt_counts_df.withColumn("_salt", salt).drop("_key", "_salts")

    salted_df = add_salt(rows, pmod(xxhash64(by), num_salts))
    replicated_df = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    # Without the hint, Spark could still broadcast the table if it underestimates its size.
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def split_by_bloom_filter(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may be in ``table`` and the rest, which can bypass a join with it.

    A Bloom filter of the table's keys splits the rows without shuffling them. False positives in the first result
    increase as the filter fills up; the second result never contains a match. Each result takes a pass over ``rows``.
    """
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*(col(key).cast(dtypes[key]) for key in join_keys))
    mask_sql = "shiftleft(1L, int(shiftright(_hash, 32) & 63)) | shiftleft(1L, int(shiftright(_hash, 40) & 63))"

    def add_bloom_columns(df: DataFrame) -> DataFrame:
        bloom_cols = {"_word": pmod("_hash", lit(words)), "_bits": expr(mask_sql)}
        return df.withColumn("_hash", key_hash).withColumns(bloom_cols)

    bloom_df = checkpoint(
        add_bloom_columns(table).groupBy("_word").agg(bit_or("_bits").alias("_set"))
    )
    probed_df = add_bloom_columns(rows).join(broadcast(bloom_df), "_word", "left")
    may_match = expr("(coalesce(_set, 0) & _bits) = _bits")
    return probed_df.where(may_match).select(rows.columns), probed_df.where(
        ~may_match
    ).select(rows.columns)


def many_to_many_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: list[str],
    by: tuple[str, str],
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides. Each side is read twice, so materialize expensive inputs.

    The rows of a hot key are hashed into blocks using the left and right columns in ``by``. Each pair of left and
    right blocks gets its own join key, so no single task has to compute a key's full Cartesian product.
    """
    tagged_keys_df = left_df.select(*join_keys, lit(0).alias("_side")).union(
        right_df.select(*join_keys, lit(1))
    )
    block_counts = [
        ceil(count_if(col("_side") == side) / rows_per_block).alias(f"_blocks_{side}")
        for side in (0, 1)
    ]
    hot_keys_df = checkpoint(
        tagged_keys_df.groupBy(join_keys)
        .agg(*block_counts)
        .where("_blocks_0 * _blocks_1 > 1")
    )

    def assign_blocks(rows: DataFrame, side: int, other_side: int) -> DataFrame:
        with_block_counts_df = lookup(
            rows, hot_keys_df, join_keys, "left", by=by[side], measure=True
        ).fillna(1, ["_blocks_0", "_blocks_1"])
        return with_block_counts_df.select(
            *rows.columns,
            pmod(xxhash64(by[side]), col(f"_blocks_{side}")).alias(f"_block_{side}"),
            explode(sequence(lit(0), col(f"_blocks_{other_side}") - 1)).alias(
                f"_block_{other_side}"
            ),
        )

    joined_df = assign_blocks(left_df, 0, 1).join(
        assign_blocks(right_df, 1, 0).hint("merge"),
        [*join_keys, "_block_0", "_block_1"],
    )
    return joined_df.drop("_block_0", "_block_1")


def anti_join(
    rows: DataFrame, existing_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows``, expected to be one per key, whose key is not in ``existing_df``.

    Existing keys are deduplicated before the shuffle. The outer join is deliberate: if ``existing_df`` looks small,
    Spark pushes an anti join below the aggregation that produced ``rows``. If it then proves too large to broadcast,
    all unaggregated rows are shuffled, and those of a hot key end up in a single task.
    """
    existing_keys_df = (
        existing_df.select(*join_keys).distinct().withColumn("_is_known", lit(True))
    )
    return (
        rows.join(existing_keys_df, list(join_keys), "left")
        .where("_is_known IS NULL")
        .select(rows.columns)
    )
