"""Ingestion of CSV measure files, parsed line by line so that a malformed line cannot corrupt other records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode_outer,
    expr,
    from_csv,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import DataType

from jamhouse.functions.numeric import percent
from jamhouse.operators.conform import cast_decimals_to_double
from jamhouse.operators.constraints import first_violated_rule
from jamhouse.operators.ranking import numbered
from jamhouse.session import checkpoint
from jamhouse.sources import schemas
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.warehouse import Warehouse

LINES = "lignes"
HEADER, MALFORMED = "header", "malformed"

# Accepted format per type. Spark's CSV reader alone would also accept 'NaN', '1e3', '3d', 'TRUE' or stray quotes.
_TYPE_PATTERNS = {
    schemas.TIME: r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    schemas.INT: r"[+-]?\d++",
    schemas.DOUBLE: r"[+-]?(?:\d++\.?+\d*+|\.\d++)",
    schemas.FLAG: "True|False",
}
_CSV_OPTIONS = {
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "columnNameOfCorruptRecord": "broken",
}


def _field_pattern(data_type: DataType) -> str:
    """Return a regex for a quoted, unquoted or empty field. It avoids backtracking, so any line length is safe."""
    if data_type == schemas.TEXT:
        return '(?:"(?:[^"]++|"")*+"|[^,"]*+)'
    return f'(?:"(?:{_TYPE_PATTERNS[data_type]})?"|(?:{_TYPE_PATTERNS[data_type]})?)'


_RECORD_PATTERN = (
    r"\A"
    + ",".join(_field_pattern(field.dataType) for field in schemas.MEASURE_FILE)
    + r"\z"
)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as ``line_id``, ``file_name`` and ``raw_line``, numbering lines in file order."""
    lines = spark.read.text(path).select(
        "_metadata.file_name",
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("position"),
        col("value").alias("raw_line"),
    )
    return numbered(
        lines, "line_id", "file_path", "file_block_start", "position"
    ).select(schemas.MEASURE_LINES.names)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the 20 typed fields to each line, and a ``reason``: 'header', 'malformed', or null if well-formed."""
    raw_line = col("raw_line")
    schema_ddl = f"{schemas.MEASURE_FILE.toDDL()}, broken string"
    record = from_csv(
        when(raw_line.rlike(_RECORD_PATTERN), raw_line), schema_ddl, _CSV_OPTIONS
    )
    rules = {
        HEADER: raw_line.startswith("date_heure,"),
        MALFORMED: isnull("record") | isnotnull("record.broken"),
    }
    # ``explode`` forces a single parse; with a plain projection, each filter would re-evaluate ``from_csv``.
    parsed = lines.withColumn("record", explode_outer(array(record)))
    return parsed.select(
        *lines.columns, "record.*", first_violated_rule(rules).alias("reason")
    ).drop("broken")


def get_well_formed_measures(lines: DataFrame) -> DataFrame:
    """Return the successfully parsed measures with their ``line_id``. Value ranges are not validated."""
    return (
        parse_lines(lines)
        .where("reason IS NULL")
        .select("line_id", *schemas.MEASURE_FILE.names)
    )


def summarise_measures(measures: DataFrame) -> DataFrame:
    """Return the row count and percentage per level of service, along with overall statistics."""
    mean_columns = {
        "volume_moyen": "volume_vehicules",
        "vitesse_moyenne": "vitesse_moyenne_kmh",
        "indice_moyen": "indice_congestion",
    }
    subtotals = checkpoint(
        measures.groupBy("niveau_service", "code_segment").agg(
            count("*").alias("lines"),
            *(
                F.sum(column).alias(f"sum_{name}")
                for name, column in mean_columns.items()
            ),
            *(
                count(column).alias(f"count_{name}")
                for name, column in mean_columns.items()
            ),
        )
    )
    overall_stats = struct(
        F.sum("lines").alias("total_mesures"),
        count_distinct("code_segment").alias("nb_segments"),
        *(
            expr(f"try_divide(sum(sum_{name}), sum(count_{name}))").alias(name)
            for name in mean_columns
        ),
    )
    by_level = subtotals.groupBy("niveau_service").agg(
        F.sum("lines").alias("nb_mesures")
    )
    return by_level.withColumn("overall", subtotals.agg(overall_stats).scalar()).select(
        "niveau_service",
        "nb_mesures",
        percent(col("nb_mesures"), col("overall.total_mesures"), 1).alias(
            "pct_mesures"
        ),
        "overall.*",
    )


def read_measure_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all measure files into one typed table, and quarantine malformed lines."""
    lines = Inputs(spark, data_dir).measure_lines
    malformed = parse_lines(lines).where(col("reason") == MALFORMED)
    Warehouse.new(spark).quarantine(LINES).replace(
        malformed.select(*lines.columns, "reason")
    )
    return get_well_formed_measures(lines)


def traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the measure files before loading: levels of service, segment coverage and mean measures."""
    return cast_decimals_to_double(
        summarise_measures(
            get_well_formed_measures(Inputs(spark, data_dir).measure_lines)
        )
    )
