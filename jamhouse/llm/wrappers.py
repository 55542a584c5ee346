"""Extract the main text of web pages using wrapper induction.

Pages from the same host are aligned so that elements with the same role share a slot. Text that is constant within a
slot belongs to the site template. The slot with the most varying prose is the article body, and its full span is kept.
Tags and names that suggest boilerplate are weighed against that prose and are never decisive on their own.

Every page contributes to its host's statistics, but no task has to hold an entire host. Each distinct shape is aligned
once, against a few candidates found by an equi-join. Spark aggregates statistics by slot and joins them to each page.
"""

import json
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    lower,
    max_by,
    md5,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from jamhouse.llm.articles import Wrapper, page_texts
from jamhouse.llm.batches import limit_arrow_batch_size
from jamhouse.llm.expressions import find_all, null_to_empty
from jamhouse.llm.outlines import outlined
from jamhouse.llm.tree_matching import NAMED_LABEL_PATTERN, generalised, slots_of
from jamhouse.operators.joins import lookup
from jamhouse.session import written


def extract_articles(pages: DataFrame, use_markup: bool = True) -> DataFrame:
    """Extract the main text of each page.

    Returns ``page_id``, ``url``, ``text``, ``n_chars`` and ``n_aligned`` (pages with the same host and layout).

    Text blocks are separated by a blank line. Null or empty ``html`` yields empty text, pages are never truncated, and
    empty input yields no rows. A page has no template if it is the only one on its host, or if its ``url`` is null or
    has no host; extraction then relies on markup and the amount of prose. Duplicate rows each get a result, but copies
    of a page count once in the statistics. Ties between slots go to the first on the page. Other columns are ignored.

    If ``use_markup`` is false, tags and names are not used as boilerplate signals.
    """
    limit_arrow_batch_size(pages.sparkSession)
    host = coalesce(
        nullif(_extract_host("url"), lit("")),
        concat(lit("/"), xxhash64("page_id", "url", "html")),
    )
    build_outline = partial(outlined, use_markup=use_markup)
    page = _apply_in_batches(
        build_outline,
        "shape string, outline string, lines string",
        null_to_empty("html"),
    )
    parsed_pages = pages.select(
        "page_id", "url", host.alias("host"), page.alias("page")
    )
    parsed_pages = written(
        parsed_pages.selectExpr("page_id", "url", "host", "page.*").withColumn(
            "key", _shape_key()
        )
    )
    nodes = written(_align_shapes(_shapes(parsed_pages)))

    lines = split("lines", "\n")
    line_features = {
        "digests": transform(lines, lambda line: xxhash64(line)),
        "lengths": transform(lines, length),
    }
    salted_pages = parsed_pages.withColumns(
        line_features | {"salt": xxhash64("page_id", "url")}
    )

    def map_pages(
        func: Callable,
        return_type: str,
        slot_stats: DataFrame | None = None,
        *extra_cols: str,
    ) -> DataFrame:
        """Add a ``result`` column by applying ``func`` to each page's outline, node statistics and ``extra_cols``."""
        node_stats = (
            nodes
            if slot_stats is None
            else lookup(nodes, slot_stats, "slot", "left", by="key", measure=True)
        )
        sorted_stats = sort_array(
            collect_list(struct("node", *node_stats.drop("key", "node").columns))
        )
        stats_by_shape = node_stats.groupBy("key").agg(
            to_json(sorted_stats).alias("evidence")
        )
        result = _apply_in_batches(
            func,
            return_type,
            *extra_cols,
            "outline",
            *line_features,
            shared_json="evidence",
        )
        return lookup(
            salted_pages, stats_by_shape, "key", by="salt", measure=True
        ).withColumn("result", result)

    content_schema = (
        "identity long, content array<struct<slot: long, digest: long, length: int>>"
    )
    text_stats = written(
        _compute_slot_text_stats(
            map_pages(page_texts, content_schema).select("result.*")
        )
    )
    prose = map_pages(
        _slot_prose, "array<struct<slot: long, prose: long>>", text_stats
    ).select(inline("result"))
    prose_stats = prose.groupBy("slot").agg(
        F.sum("prose").alias("prose"), count("*").alias("seen")
    )
    articles = map_pages(
        _extract_article,
        "text string, n_aligned int",
        prose_stats.join(text_stats, "slot", "left"),
        "lines",
    )
    n_chars = length("result.text").cast("long").alias("n_chars")
    return articles.select("page_id", "url", "result.text", n_chars, "result.n_aligned")


def _extract_host(url_col: str) -> Column:
    """Return the lowercase host name, or an empty string if the URL has none."""
    return lower(
        regexp_extract(
            null_to_empty(url_col), r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1
        )
    )


def _shape_key() -> Column:
    """Build a join key from host and shape. Pages with the same key have the same slots and share one statistics row."""
    return md5(concat_ws(" ", "host", "shape"))


def _apply_in_batches(
    func: Callable,
    return_type: str,
    *columns: Column | str,
    shared_json: str | None = None,
) -> Column:
    """Apply ``func`` row by row over Arrow batches. ``shared_json`` is parsed once per distinct value and passed last."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*arrays: pa.Array) -> pa.Array:
        arguments = [array.to_pylist() for array in arrays]
        if shared_json:
            parsed_json = {text: json.loads(text) for text in set(arguments[-1])}
            arguments[-1] = map(parsed_json.get, arguments[-1])
        return pa.array(list(map(func, *arguments)), arrow_type)

    return arrow_udf(process_batch, return_type)(*columns, *filter(None, [shared_json]))


def _shapes(parsed_pages: DataFrame) -> DataFrame:
    """Return the ``shape``, ``pages`` count and label ``paths`` per ``key``, dropping label names unique to one page."""
    text_hash = xxhash64("lines")
    aggregates = (
        count("*").alias("pages"),
        F.min(text_hash).alias("first"),
        F.max(text_hash).alias("last"),
    )
    shapes = written(parsed_pages.groupBy("key", "host", "shape").agg(*aggregates))
    labels = shapes.withColumn(
        "label", explode(array_distinct(find_all("shape", NAMED_LABEL_PATTERN)))
    )
    label_stats = labels.groupBy("host", "label").agg(
        F.min("key").alias("key"),
        expr("min(first) = max(last) AND min(key) = max(key) AS is_rare"),
    )
    rare_labels = (
        label_stats.where("is_rare")
        .groupBy("key")
        .agg(collect_list("label").alias("rare"))
    )
    generalised_shape = _apply_in_batches(
        generalised, "shape string, paths array<long>", "shape", "rare"
    ).alias("general")
    return written(
        shapes.join(rare_labels, "key", "left")
        .select("*", generalised_shape)
        .select("key", "host", "pages", "general.*")
    )


def _align_shapes(shapes: DataFrame) -> DataFrame:
    """Assign a ``slot`` to each ``node`` of each ``key``.

    Each label path contributes one candidate: the host's most frequent shape containing that path. A shape therefore
    needs at most one comparison per path, however many layouts its host has. Candidates are tried most frequent first.
    """
    paths = shapes.select("key", "host", "pages", explode("paths").alias("path"))
    top_shape_by_path = paths.groupBy("host", "path").agg(
        max_by("key", struct("pages", "key")).alias("leader")
    )
    candidate_pairs = (
        lookup(paths, written(top_shape_by_path), ["host", "path"], by="key")
        .select("key", "leader")
        .distinct()
    )
    layouts = shapes.selectExpr("key AS leader", "pages", "shape")
    ranked_shapes = sort_array(
        collect_list(struct("pages", "leader", "shape")), asc=False
    )["shape"]
    candidates = (
        lookup(written(candidate_pairs), layouts, "leader", by="key")
        .groupBy("key")
        .agg(ranked_shapes.alias("candidates"))
    )
    slots = _apply_in_batches(slots_of, "array<long>", "host", "shape", "candidates")
    return shapes.join(candidates, "key").select(
        "key", posexplode(slots).alias("node", "slot")
    )


def _compute_slot_text_stats(pages: DataFrame) -> DataFrame:
    """Count the distinct ``pages`` with text in each ``slot``, and their total ``texts`` and ``chars``.

    The ``common`` column is a JSON list of the digest, length and count of each text found on at least two and at least
    half of these pages, so it has at most twice as many entries as the slot has on an average page.
    """
    # Add one sentinel entry with a null digest per page and slot, so that the same aggregation also counts pages.
    sentinels_sql = "transform(array_distinct(content.slot), slot -> struct(slot, bigint(NULL) AS digest, 0 AS length))"
    distinct_pages = pages.groupBy("identity").agg(F.min("content").alias("content"))
    entries = distinct_pages.selectExpr(f"inline(concat(content, {sentinels_sql}))")
    counts = written(entries.groupBy("slot", "digest", "length").count())
    page_counts = counts.where("digest IS NULL").selectExpr("slot", "count AS pages")
    text_counts = counts.where("digest IS NOT NULL")
    totals = text_counts.groupBy("slot").agg(
        F.sum("count").alias("texts"), expr("sum(count * length) AS chars")
    )
    common_texts = lookup(
        text_counts.where("count >= 2"), page_counts, "slot", by="digest"
    ).where("2 * count >= pages")
    common_by_slot = common_texts.groupBy("slot").agg(
        expr("to_json(collect_list(array(digest, length, count))) AS common")
    )
    return page_counts.join(totals, "slot").join(common_by_slot, "slot", "left")


def _slot_prose(*page) -> list[tuple[int, int]]:
    return Wrapper(*page).slot_prose()


def _extract_article(lines: str, *page) -> tuple[str, int]:
    wrapper = Wrapper(*page, lines)
    return wrapper.main_text(), wrapper.n_aligned
