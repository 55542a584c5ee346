"""Near-duplicate detection by SimHash with deletion-variant signatures.

Fingerprints within Hamming distance d are split into only ``d // 2 + 1`` segments, so that one segment differs in at
most one bit. Such long segments rarely collide by chance. A *cell* is one value of one segment. It is indexed under
each variant that has one bit replaced by a wildcard, an equi-join on the variants pairs the cells that differ in
one bit, and the fingerprints of equal or paired cells are verified (Zhang et al., "HmSearch", 2013).

Exact duplicates share one fingerprint and are searched once. Near duplicates can still make a cell dense. Its
fingerprints are then linked through shared Hamming midpoints instead of being compared pairwise, which is still exact
and takes linear work.
"""

from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from jamhouse.llm.batches import per_text
from jamhouse.llm.expressions import salt
from jamhouse.operators.components import connected_components
from jamhouse.operators.joins import lookup
from jamhouse.session import written

BITS = 64
HASH_SEED = 42
# A cell with more distinct fingerprints than this is dense. Random collisions give 7 per cell at 30 billion documents.
DENSE_CELL_THRESHOLD = 32

_SHINGLES_PER_CHUNK = 2**16 - 1
_CELL_KEYS = ["segment", "cell"]


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are linked if at most ``max_distance`` bits differ. Texts that are null or have no words get
    fingerprint 0, which is linked like any other. Duplicate rows each get a result. Rows with a null ``doc_id`` are
    linked too but never supply the component id, so a component with only such rows has a null id. Empty input returns
    no rows, and other columns are ignored.
    """
    fingerprints = written(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    return _with_components(fingerprints, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def deduplicate_documents(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` (nulls last) in each component of :func:`find_near_duplicates`.

    Ties are broken by a hash of the full row, and only one of several identical rows is kept.
    """
    hashed = docs.select("doc_id", "text", struct("*").alias("row")).withColumn(
        "row_hash", _row_hash(docs)
    )
    fingerprints = written(
        hashed.select(
            "doc_id",
            "row_hash",
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    min_id_rows = _with_components(fingerprints, max_distance).where(
        "doc_id <=> component_id"
    )
    row_counts = min_id_rows.groupBy("component", "doc_id", "row_hash").count()
    canonical = row_counts.groupBy("component").agg(
        F.min(struct("row_hash", "doc_id", "count")).alias("row")
    )

    # The id is part of the join key because 64-bit hashes do collide across billions of rows.
    join_keys = [zeroifnull("doc_id").alias("id"), "row_hash"]
    canonical_keys = written(canonical.select("row.*").select(*join_keys, "count"))
    salted = hashed.select(*join_keys, "row", salt().alias("salt"))
    matched = lookup(
        salted,
        canonical_keys,
        ["id", "row_hash"],
        by="salt",
        keys_like=fingerprints.select(*join_keys),
    )
    if not canonical_keys.where("count > 1").isEmpty():
        matched = matched.dropDuplicates(["id", "row_hash"])
    return matched.select("row.*")


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text: a bit is set if it is set in over half of the shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Shingles are joined by spaces and weighted by
    frequency. A text with fewer than ``shingle_words`` words is a single shingle.
    """
    return per_text(
        text,
        "long",
        lambda: partial(_compute_fingerprints, shingle_words=shingle_words),
    )


def links(
    fingerprints: DataFrame,
    max_distance: int,
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return enough edges (``a``, ``b``) within ``max_distance`` to connect all such pairs of distinct fingerprints."""
    if not 0 <= max_distance <= 4:
        raise ValueError(
            "max_distance must be from 0 to 4; beyond that, segments are too short to be selective."
        )
    bounds = [BITS * i // (max_distance // 2 + 1) for i in range(max_distance // 2 + 2)]
    masks = _long_array_literal(
        [(1 << end) - (1 << start) for start, end in pairwise(bounds)]
    )
    cells = transform(masks, lambda mask: mask.bitwiseAND(col("fingerprint")))
    members = fingerprints.select("fingerprint", posexplode(cells).alias(*_CELL_KEYS))
    cell_pairs = written(
        _find_cell_pairs(
            written(members.groupBy(*_CELL_KEYS).count()), bounds, dense_threshold
        )
    )

    left = members.toDF("a", *_CELL_KEYS)
    right = members.toDF("b", "segment", "other")
    candidates = (
        cell_pairs.where("NOT crowded")
        .join(left, _CELL_KEYS)
        .join(right, ["segment", "other"])
    )
    verified = candidates.where(
        f"(cell != other OR a < b) AND bit_count(a ^ b) <= {max_distance}"
    )

    dense_cells = cell_pairs.where("crowded").select(
        "segment", explode(array("cell", "other")).alias("cell")
    )
    dense_members = lookup(
        members,
        written(dense_cells.distinct()),
        _CELL_KEYS,
        "left_semi",
        by="fingerprint",
    )
    return verified.select("a", "b").union(
        _build_midpoint_links(
            dense_members.select("fingerprint").distinct(), max_distance
        )
    )


def _find_cell_pairs(
    cell_counts: DataFrame, bounds: list[int], dense_threshold: int
) -> DataFrame:
    """Pair cells that differ in one bit, and pair each ``cell`` that has multiple fingerprints with itself.

    A variant matches at most two cells, so the join has no hot keys.
    """
    flagged = cell_counts.withColumn("crowded", col("count") > dense_threshold)
    start = get(lit(bounds), "segment")
    end = get(lit(bounds), col("segment") + 1)
    variants = flagged.select(
        *_CELL_KEYS, "crowded", explode(sequence(start, end - 1)).alias("wildcard")
    )
    variants = variants.withColumn("variant", expr("cell & ~shiftleft(1L, wildcard)"))
    zero_bit_variants = variants.where("cell = variant").selectExpr(
        "wildcard", "variant", "crowded AS other_crowded"
    )
    adjacent = variants.where("cell != variant").join(
        zero_bit_variants.hint("merge"), ["variant", "wildcard"]
    )
    return adjacent.selectExpr(
        *_CELL_KEYS, "variant AS other", "crowded OR other_crowded AS crowded"
    ).union(
        flagged.where("count > 1").selectExpr(*_CELL_KEYS, "cell AS other", "crowded")
    )


def _build_midpoint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link nearby fingerprints through shared midpoints in Hamming space.

    Two fingerprints within ``max_distance`` share a point within half that distance of each, rounded down for one of
    them. All fingerprints that share a point are close to the minimum one within the rounded-down radius, and are
    linked to it. Each fingerprint has a fixed number of points (65 at distance 2), which also bounds the fingerprints
    per point.
    """
    radii = range((max_distance + 1) // 2 + 1)
    flip_masks = _long_array_literal(
        [
            sum(1 << bit for bit in bits)
            for radius in radii
            for bits in combinations(range(BITS), radius)
        ]
    )
    neighbours = fingerprints.select(
        col("fingerprint").alias("a"), explode(flip_masks).alias("flip")
    )
    hub_candidate = when(bit_count("flip") <= max_distance // 2, col("a"))
    hub = F.min(hub_candidate).over(Window.partitionBy(expr("a ^ flip")))
    return neighbours.select("a", hub.alias("b")).where("a != b")


def _with_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component`` (a representative fingerprint) and ``component_id`` (the component's minimum ``doc_id``).

    Only fingerprints with exact or near duplicates need to be in the lookup table.
    """
    groups = written(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("size")
        )
    )
    labels = connected_components(written(links(groups, max_distance)), col("a")).toDF(
        "fingerprint", "component"
    )
    labelled = groups.join(labels, "fingerprint", "left").where(
        "size > 1 OR component IS NOT NULL"
    )
    duplicates = written(
        labelled.selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )

    min_ids = duplicates.groupBy("component").agg(F.min("first").alias("component_id"))
    component_lookup = written(
        lookup(duplicates, min_ids, "component", by="fingerprint").drop("first")
    )
    component_cols = {
        "component": coalesce("component", "fingerprint"),
        "component_id": coalesce("component_id", "doc_id"),
    }
    return lookup(
        fingerprints.withColumn("salt", salt("doc_id")),
        component_lookup,
        "fingerprint",
        "left",
        by="salt",
    ).withColumns(component_cols)


def _row_hash(docs: DataFrame) -> Column:
    """Hash the ``row`` struct. Spark cannot hash maps or variants, so rows that contain them are hashed as JSON."""
    schema_string = docs.schema.simpleString()
    return xxhash64(
        to_json("row")
        if "map<" in schema_string or "variant" in schema_string
        else "row"
    )


def _long_array_literal(bitmasks: list[int]) -> Column:
    """Convert unsigned 64-bit masks to an array literal of signed longs."""
    return lit(np.array(bitmasks, np.uint64).view(np.int64))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    packed = b"".join(
        _simhash(text.as_py(), shingle_words) for text in texts.cast(pa.binary())
    )
    return pa.array(np.frombuffer(packed, "<i8"))


def _simhash(text: bytes, shingle_words: int) -> bytes:
    # On bytes, ``lower`` and ``split`` only recognise ASCII letters and whitespace.
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for offset in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLES_PER_CHUNK].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
