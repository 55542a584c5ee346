"""Ingestion of raw weather documents into one classified row per hour."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    day,
    desc,
    exists,
    format_string,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    month,
    posexplode,
    row_number,
    schema_of_variant,
    sha2,
    struct,
    try_divide,
    weekday,
    when,
    year,
)

from jamhouse.functions import clock, weather
from jamhouse.functions.numeric import fill_missing, percent
from jamhouse.operators.conform import cast_decimals_to_double
from jamhouse.operators.constraints import first_violated_rule
from jamhouse.operators.dedupe import keep_highest
from jamhouse.operators.joins import lookup
from jamhouse.session import run_concurrently
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.warehouse import Warehouse

WEATHER = "meteo"

# Maps each array parallel to ``time`` in a document's ``hourly`` object to its output column and type.
HOURLY_ARRAYS = {
    "temperature_2m": ("temperature_c", "double"),
    "precipitation": ("precipitation_mm", "double"),
    "rain": ("pluie_mm", "double"),
    "relative_humidity_2m": ("humidite_pct", "int"),
    "windspeed_10m": ("vent_kmh", "double"),
    "weathercode": ("code_meteo_wmo", "int"),
    "visibility": ("visibilite_m", "double"),
    "cloudcover": ("couverture_nuages_pct", "int"),
}
# Defaults for hours with no weather data.
DEFAULT_CONDITION = weather.CLOUDY
DEFAULT_RAIN_MM = 0.0
DEFAULT_TEMPERATURE_C = 26.0

# Times are read as variants, because Spark would otherwise coerce any JSON value to a string.
_ARRAY_TYPES = ", ".join(
    f"{array}: array<{data_type}>" for array, (_, data_type) in HOURLY_ARRAYS.items()
)
_DOCUMENT_SCHEMA = (
    f"struct<hourly: struct<time: array<variant>, {_ARRAY_TYPES}>, _seal: string>"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def validate_documents(documents: DataFrame) -> DataFrame:
    """Parse each JSON body into ``hourly``, and add a rejection ``reason`` (null if valid)."""
    # The parser ignores anything after the first value, so wrap the body in an array between two sentinels. A body that
    # closes the array or opens another displaces them, and it cannot forge one, because they hold its own digest.
    digest = sha2("body", 256)
    wrapped = format_string(
        '{"bodies":[{"_seal":"%1$s"},%2$s,{"_seal":"%1$s"}]}', digest, "body"
    )
    intact = (
        (array_size("bodies") == 3)
        & (get("bodies._seal", 0) == digest)
        & (get("bodies._seal", 2) == digest)
    )
    parsed = from_json(
        wrapped,
        f"bodies array<{_DOCUMENT_SCHEMA}>, broken string",
        _STRICT_JSON_OPTIONS,
    )
    sizes = F.array(
        *(array_size(f"hourly.{array}") for array in ("time", *HOURLY_ARRAYS))
    )
    rules = {
        "empty": isnull("body") | ~col("body").rlike(r"\S"),
        "unreadable": isnotnull("broken") | ~intact.eqNullSafe(True),
        "missing_array": exists(sizes, isnull),
        "unequal_arrays": array_min(sizes) != array_max(sizes),
        "time_not_text": exists(
            "hourly.time", lambda time: ~schema_of_variant(time).isin("STRING", "VOID")
        ),
    }
    # ``inline`` forces a single parse; with a plain projection, each filter would re-evaluate ``from_json``.
    return (
        documents.select("*", inline(F.array(parsed)))
        .withColumn("hourly", get("bodies", 1).hourly)
        .select(
            *documents.columns, "hourly", first_violated_rule(rules).alias("reason")
        )
    )


def build_hourly_weather(documents: DataFrame) -> DataFrame:
    """Return one row per hour, taking all values from the most recently fetched valid document that covers it."""
    columns = [column for column, _ in HOURLY_ARRAYS.values()]
    arrays = (
        col(f"hourly.{array}").alias(column)
        for array, (column, _) in HOURLY_ARRAYS.items()
    )
    time = col("hour.time").cast("string")
    exploded = (
        validate_documents(documents)
        .where("reason IS NULL")
        .select(
            "doc_id",
            "fetched_at",
            posexplode(arrays_zip("hourly.time", *arrays)).alias("position", "hour"),
        )
        .select(
            when(
                time.rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d\z"),
                time.try_cast("timestamp_ntz"),
            ).alias("date_heure"),
            struct("fetched_at", "doc_id", "position").alias("recency"),
            struct(*(f"hour.{column}" for column in columns)).alias("values"),
        )
    )
    latest = keep_highest(
        exploded.where("date_heure IS NOT NULL"), ["date_heure"], "recency"
    )
    return (
        latest.select("date_heure", "values.*")
        .withColumn(
            "condition_meteo",
            weather.weather_condition(col("pluie_mm"), col("code_meteo_wmo")),
        )
        .withColumns(
            {
                "coefficient_impact_trafic": weather.traffic_impact(
                    col("condition_meteo")
                ),
                "annee": year("date_heure"),
                "mois": month("date_heure"),
                "jour": day("date_heure"),
                "heure": F.hour("date_heure"),
                "jour_semaine": weekday("date_heure"),
            }
        )
    )


def publish_weather(warehouse: Warehouse, documents: DataFrame) -> None:
    """Write the hourly weather file, and quarantine the rejected documents."""
    rejected = validate_documents(documents).where("reason IS NOT NULL").drop("hourly")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.hand_off(WEATHER).replace(build_hourly_weather(documents)),
        lambda: warehouse.quarantine(WEATHER).replace(rejected),
    )


def with_weather(
    readings: DataFrame, hourly_weather: DataFrame, raw: DataFrame | None = None
) -> DataFrame:
    """Join each reading to the weather for its hour. Missing hours use the defaults and are not forward-filled.

    If the readings are derived from a ``raw`` table, that table is used to detect skewed join keys.
    """
    weather_lookup = hourly_weather.selectExpr(
        "date_heure AS heure_meteo",
        "true AS meteo_trouvee",
        "condition_meteo",
        "pluie_mm",
        "temperature_c",
    )
    hour = clock.floor_time(col("date_heure"), 60)
    keyed, keyed_raw = (
        df.withColumn("heure_meteo", hour)
        for df in (readings, readings if raw is None else raw)
    )
    return lookup(
        keyed,
        weather_lookup,
        "heure_meteo",
        "left",
        by="reading_id",
        measure=True,
        keys_like=keyed_raw,
    ).select(
        *keyed.columns,
        isnotnull("meteo_trouvee").alias("meteo_trouvee"),
        coalesce("condition_meteo", lit(DEFAULT_CONDITION)).alias("condition_meteo"),
        fill_missing(col("pluie_mm"), DEFAULT_RAIN_MM).alias("pluie_mm"),
        fill_missing(col("temperature_c"), DEFAULT_TEMPERATURE_C).alias(
            "temperature_c"
        ),
    )


def summarise_weather(hourly_weather: DataFrame) -> DataFrame:
    """Return hour counts and percentages per condition, with overall statistics. The windows span at most five rows."""
    by_condition = hourly_weather.groupBy("condition_meteo").agg(
        count("*").alias("nb_heures"),
        F.sum("temperature_c").alias("degrees"),
        count("temperature_c").alias("temperatures"),
        F.sum("precipitation_mm").alias("precipitation"),
    )
    overall = {
        name: F.sum(name).over(Window.partitionBy())
        for name in by_condition.columns[1:]
    }
    return by_condition.select(
        "condition_meteo",
        row_number()
        .over(Window.orderBy(desc("nb_heures"), "condition_meteo"))
        .alias("rang"),
        "nb_heures",
        percent(col("nb_heures"), overall["nb_heures"], 1).alias("pct_heures"),
        overall["nb_heures"].alias("total_heures"),
        try_divide(overall["degrees"], overall["temperatures"]).alias(
            "temperature_moyenne"
        ),
        overall["precipitation"].alias("precipitation_totale"),
    )


def ingest_weather_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly weather file, quarantine invalid documents, and return the written rows."""
    warehouse = Warehouse.new(spark)
    publish_weather(warehouse, Inputs(spark, data_dir).weather_documents)
    return warehouse.hand_off(WEATHER).read()


def attach_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every reading, valid or not, to the weather for its hour."""
    inputs = Inputs(spark, data_dir)
    readings = inputs.readings.select("reading_id", "date_heure").distinct()
    return with_weather(
        readings, build_hourly_weather(inputs.weather_documents), inputs.readings
    )


def weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the weather history: hours per condition, mean temperature and total precipitation."""
    return cast_decimals_to_double(
        summarise_weather(
            build_hourly_weather(Inputs(spark, data_dir).weather_documents)
        )
    )
