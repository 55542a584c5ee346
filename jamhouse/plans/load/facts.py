"""Load the fact table in two idempotent steps.

*Staging* resolves each line's dimension keys, validates it, and stores the result. *Committing* appends the valid
lines in batches of whole days. Each batch is published together with the load's progress metadata, so an
interrupted load is resumed by committing again.
"""

from dataclasses import asdict, dataclass, replace
from datetime import date, datetime
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    max_by,
    struct,
    to_csv,
    when,
)

from jamhouse.functions import clock, weather
from jamhouse.functions.numeric import overflows
from jamhouse.functions.traffic import ALL_LEVELS
from jamhouse.operators.conform import cast_decimals_to_double, conform_to_schema
from jamhouse.operators.constraints import (
    ConstraintError,
    violates_any_rule,
    first_violated_rule,
    not_in,
)
from jamhouse.operators.dedupe import keep_lowest
from jamhouse.operators.filters import build_key_filter
from jamhouse.operators.joins import fits_broadcast, lookup, anti_join
from jamhouse.operators.ranking import get_max_key, numbered
from jamhouse.plans.ingest.measure_files import HEADER, LINES, parse_lines
from jamhouse.plans.maintenance.ranges import add_range_columns, read_days
from jamhouse.plans.tally import RowCounts, log_row_counts
from jamhouse.session import run_concurrently, written
from jamhouse.settings import DEFAULT_SETTINGS, Settings
from jamhouse.sources import schemas
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.schemas import FACT_GRAIN
from jamhouse.sources.tables import Table
from jamhouse.sources.warehouse import STAGING, Warehouse

DEFAULT_BATCH_ID = "BATCH_ETL_001"
MEASURES = [name for name in schemas.MEASURE_FILE.names if name in schemas.FACTS.names]


@dataclass(frozen=True)
class Progress:
    """Load progress, stored in the fact table's version metadata with each commit.

    Attributes:
        staged_version: the version of the staging table being loaded.
        after_version, after_id: the fact table's version and maximum id before the load.
        last_version, last_id: the fact table's version and maximum id after the latest batch.
        last_day: the last day whose lines are committed.
    """

    staged_version: int
    after_version: int
    after_id: int
    last_version: int
    last_id: int
    last_day: str

    @classmethod
    def starting(cls, staged_version: int, version: int, highest_id: int) -> "Progress":
        return cls(
            staged_version, version, highest_id, version, highest_id, str(date.min)
        )

    def advanced(self, facts: int, last_day: date) -> "Progress":
        """Return the progress after committing a batch of ``facts`` rows ending on ``last_day``."""
        return replace(
            self,
            last_version=self.last_version + 1,
            last_id=self.last_id + facts,
            last_day=str(last_day),
        )


def range_rules() -> dict[str, Column]:
    """Return named conditions that are true when a fact's value is out of range."""
    return {
        "volume": expr("volume_vehicules < 0"),
        "vitesse": expr("vitesse_moyenne_kmh < 0"),
        "vitesse_libre": expr("vitesse_libre_kmh <= 0"),
        "indice": expr("indice_congestion <= 0"),
        "delai": expr("delai_supplementaire_min < 0"),
        "niveau": not_in("niveau_service", ALL_LEVELS),
    }


def get_latest_places(places: DataFrame, *attributes: str) -> DataFrame:
    """Return the highest ``id_lieu`` per ``code_segment``, active or not, with that row's ``attributes``."""
    latest_attributes = (max_by(name, "id_lieu").alias(name) for name in attributes)
    return places.groupBy("code_segment").agg(
        F.max("id_lieu").alias("id_lieu"), *latest_attributes
    )


def get_weather_event_ids(
    events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map each weather condition to its highest matching ``id_evenement``. Returns at most five rows."""
    labelled = events.withColumn(
        "condition_meteo", weather.event_label(settings.strict_labels)
    )
    weather_events = labelled.where(col("condition_meteo").isin(*weather.CONDITIONS))
    return weather_events.groupBy("condition_meteo").agg(
        F.max("id_evenement").alias("id_evenement")
    )


def validate_lines(
    parsed: DataFrame,
    places: DataFrame,
    events: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Resolve the dimension keys of parsed lines and set ``reason``, where null, to the first violated rule.

    Only rejected lines keep ``raw_line``. If it is missing, it is filled with the line's fields serialised as CSV.
    """
    decimal_types = {
        name: schemas.FACTS[name].dataType
        for name in MEASURES
        if dict(parsed.dtypes)[name] == "double"
    }
    overflow_rules = {
        name: overflows(col(name), data_type)
        for name, data_type in decimal_types.items()
    }
    overflow_rules["volume_pce"] = overflows(
        col("volume_vehicules"), schemas.FACTS["volume_pce"].dataType
    )
    rules = {
        "time": isnull("id_temps"),
        "place": isnull("id_lieu"),
        "event": isnull("id_evenement"),
        "required": violates_any_rule(
            {
                name: isnull(name)
                for name in MEASURES
                if not schemas.FACTS[name].nullable
            }
        ),
        "range": violates_any_rule(range_rules()),
        "overflow": violates_any_rule(overflow_rules),
    }
    raw_line = coalesce(
        "raw_line", to_csv(struct(schemas.MEASURE_FILE.names), {"escape": '"'})
    )

    def with_event_and_time_keys(lines: DataFrame) -> DataFrame:
        lines = lines.join(
            broadcast(get_weather_event_ids(events, settings)),
            "condition_meteo",
            "left",
        )
        return lines.withColumn(
            "id_temps", clock.calendar_key(col("date_heure"), settings)
        )

    latest_places = get_latest_places(places)
    if fits_broadcast(latest_places):
        resolved = with_event_and_time_keys(parsed).join(
            broadcast(latest_places), "code_segment", "left"
        )
    else:
        # Joining to places needs a shuffle, and the raw text is most of each row's size. Resolve the distinct segment
        # codes first, so the text is shuffled only for lines that are already invalid or have an unmatched code.
        parsed = written(parsed)
        place_lookup = written(
            parsed.select("code_segment")
            .distinct()
            .join(latest_places, "code_segment", "left")
        )
        is_unmatched = build_key_filter(
            "xxhash64(code_segment)", place_lookup.where(rules["place"])
        ).condition
        is_rejected = isnotnull("reason") | violates_any_rule(
            rules | {"place": is_unmatched}
        )
        pruned = with_event_and_time_keys(parsed).withColumn(
            "raw_line", when(is_rejected, raw_line)
        )
        resolved = lookup(
            pruned, place_lookup, "code_segment", "left", by="line_id", keys_like=parsed
        )
        raw_line = col("raw_line")
    validated = resolved.withColumn(
        "reason", coalesce("reason", first_violated_rule(rules))
    )
    return validated.withColumn("raw_line", when(isnotnull("reason"), raw_line))


def staged_lines_table(warehouse: Warehouse) -> Table:
    return warehouse.table(STAGING, LINES)


def stage_lines(
    warehouse: Warehouse,
    parsed: DataFrame,
    places: DataFrame,
    events: DataFrame,
    batch_id: str = DEFAULT_BATCH_ID,
) -> RowCounts:
    """Validate and stage parsed lines, and quarantine rejected lines with their raw text and reason.

    ``line_id`` must be unique. The ``batch_id`` is stored with the staged lines, so a resumed load can still be
    rolled back as a single unit.
    """
    staged = staged_lines_table(warehouse)
    staged.replace(
        validate_lines(parsed, places, events, warehouse.settings).select(
            "line_id",
            "file_name",
            "raw_line",
            "reason",
            col("date_heure").cast("date").alias("day"),
            *FACT_GRAIN,
            "id_evenement",
            *MEASURES,
        ),
        batch_id=batch_id,
    )
    measures = staged.read().where(~col("reason").eqNullSafe(HEADER))
    rejected = measures.where("reason IS NOT NULL").select(
        "line_id", "file_name", "raw_line", "reason"
    )
    row_counts, _ = run_concurrently(
        warehouse.spark,
        lambda: log_row_counts(measures, "Measure lines"),
        lambda: warehouse.quarantine(LINES).replace(rejected),
    )
    return row_counts


def get_default_member_id(dimension: DataFrame, kind: str, code: str) -> int:
    """Return the id of the dimension member with the given code. ``kind`` is 'vehicule' or 'capteur'."""
    member = dimension.where(col(f"code_{kind}") == code).orderBy(f"id_{kind}").first()
    if member is None:
        raise ConstraintError(f"dim_{kind} has no member with the code {code!r}.")
    return member[f"id_{kind}"]


def commit_staged(
    warehouse: Warehouse,
    batches: int = 1,
    stop_after: int | None = None,
    now: datetime | None = None,
) -> None:
    """Append uncommitted staged lines to the fact table in up to ``batches`` commits of similar size.

    Lines are deduplicated by place and slot: an existing fact takes precedence, then the lowest ``line_id``. Each
    batch reads only the fact partitions covering its days. ``stop_after`` limits the number of commits, leaving
    the remaining lines pending.
    """
    facts = warehouse.facts.create(schemas.PARTITIONED_FACTS)
    settings = warehouse.settings
    progress = get_load_progress(warehouse)
    pending = (
        staged_lines_table(warehouse)
        .read()
        .where(isnull("reason") & (col("day") > progress.last_day))
    )
    vehicle_id, sensor_id, day_batches = run_concurrently(
        warehouse.spark,
        lambda: get_default_member_id(
            warehouse.vehicles.read(), "vehicule", settings.default_vehicle
        ),
        lambda: get_default_member_id(
            warehouse.sensors.read(), "capteur", settings.default_sensor
        ),
        lambda: _split_days_into_batches(pending, batches),
    )
    defaults = {
        "id_vehicule": vehicle_id,
        "id_capteur": sensor_id,
        "volume_pce": col("volume_vehicules"),
        "flag_donnee_manquante": False,
        "date_chargement": clock.at(now),
        "batch_id": staged_lines_table(warehouse)
        .version()
        .notes.get("batch_id", DEFAULT_BATCH_ID),
    }
    for days in day_batches[:stop_after]:
        lines = pending.where(col("day").between(days[0], days[-1])).drop(
            "file_name", "raw_line", "reason", "day"
        )
        fact_ids = assign_new_fact_ids(lines, read_days(facts, days), progress.last_id)
        progress = progress.advanced(fact_ids.count(), days[-1])
        facts.append(
            add_range_columns(
                conform_to_schema(
                    lines.join(fact_ids, "line_id"), schemas.FACTS, **defaults
                )
            ),
            load=asdict(progress),
        )


def assign_new_fact_ids(lines: DataFrame, existing: DataFrame, after: int) -> DataFrame:
    """Assign an ``id_fait`` to the lowest ``line_id`` of each place and slot that is not in ``existing``.

    Only keys are aggregated, sorted and checkpointed. The measures are joined back afterwards on the unique
    ``line_id``, so high-volume places cannot skew that join.
    """
    first_lines = lines.groupBy(*FACT_GRAIN).agg(F.min("line_id").alias("line_id"))
    return numbered(
        anti_join(first_lines, existing, FACT_GRAIN).select("line_id"),
        "id_fait",
        "line_id",
        after=after,
    )


def _split_days_into_batches(lines: DataFrame, count: int) -> list[list[date]]:
    """Split the lines' days into up to ``count`` chronological batches with similar line counts.

    The calendar's date range bounds the number of rows collected to the driver.
    """
    day_counts = dict(sorted(lines.groupBy("day").count().collect()))
    total = sum(day_counts.values())
    batch_by_day = {
        day: offset * count // total
        for day, offset in zip(day_counts, accumulate(day_counts.values(), initial=0))
    }
    return [list(days) for _, days in groupby(day_counts, batch_by_day.get)]


def get_load_progress(warehouse: Warehouse) -> Progress:
    """Return the commit progress of the currently staged lines.

    The maximum fact id comes from the last load's metadata. The fact table is scanned for it only if that metadata
    is missing or another job has since modified the table.
    """
    fact_version = warehouse.facts.version()
    staged_version = staged_lines_table(warehouse).version()
    saved_progress = (
        Progress(**fact_version.notes["load"]) if "load" in fact_version.notes else None
    )
    is_unchanged = saved_progress and saved_progress.last_version == fact_version.number
    max_id = (
        saved_progress.last_id
        if is_unchanged
        else get_max_key(warehouse.facts.read(), "id_fait")
    )
    if saved_progress and saved_progress.staged_version == staged_version.number:
        return replace(
            saved_progress,
            last_version=fact_version.number,
            last_id=max(max_id, saved_progress.last_id),
        )
    return Progress.starting(staged_version.number, fact_version.number, max_id)


def load_lines(
    warehouse: Warehouse,
    parsed: DataFrame,
    batches: int = 1,
    now: datetime | None = None,
    batch_id: str = DEFAULT_BATCH_ID,
) -> RowCounts:
    """Stage parsed lines against the warehouse's dimensions and commit them."""
    row_counts = stage_lines(
        warehouse, parsed, warehouse.places.read(), warehouse.events.read(), batch_id
    )
    commit_staged(warehouse, batches, now=now)
    return row_counts


def read_added_facts(warehouse: Warehouse) -> DataFrame:
    """Return the facts added since the currently staged load began, without reading older files."""
    progress = get_load_progress(warehouse)
    return warehouse.facts.read(after_version=progress.after_version).where(
        col("id_fait") > progress.after_id
    )


def reconcile_line_counts(warehouse: Warehouse) -> DataFrame:
    """Count each file's staged lines by outcome: header, rejected, skipped as a duplicate, or loaded."""
    lines = staged_lines_table(warehouse).read()
    first_lines = keep_lowest(
        lines.where("reason IS NULL").select(*FACT_GRAIN, "line_id", "file_name"),
        FACT_GRAIN,
        "line_id",
    )
    facts_by_file = first_lines.join(read_added_facts(warehouse), FACT_GRAIN).groupBy(
        "file_name"
    )
    loaded_counts = facts_by_file.agg(
        F.count("*").alias("nb_loaded"),
        F.sum("volume_vehicules").alias("volume_loaded"),
    )
    staged_counts = lines.groupBy("file_name").agg(
        F.count("*").alias("nb_lines"),
        count_if(col("reason") == HEADER).alias("nb_headers"),
        count_if(col("reason") != HEADER).alias("nb_rejected"),
    )
    skipped_expr = "nb_lines - nb_headers - nb_rejected - nb_loaded AS nb_skipped"
    return (
        staged_counts.join(loaded_counts, "file_name", "left")
        .fillna(0)
        .selectExpr(*staged_counts.columns, skipped_expr, *loaded_counts.columns[1:])
    )


def _create_staged_warehouse(inputs: Inputs) -> Warehouse:
    """Create a warehouse with the input facts, vehicles and sensors, and stage the input measure lines."""
    warehouse = Warehouse.new(inputs.spark)
    facts = inputs.facts

    def copy_facts() -> None:
        progress = Progress.starting(
            staged_version=0, version=1, highest_id=get_max_key(facts, "id_fait")
        )
        warehouse.facts.replace(add_range_columns(facts), load=asdict(progress))

    run_concurrently(
        inputs.spark,
        copy_facts,
        lambda: warehouse.vehicles.replace(inputs.vehicles),
        lambda: warehouse.sensors.replace(inputs.sensors),
        lambda: stage_lines(
            warehouse, parse_lines(inputs.measure_lines), inputs.places, inputs.events
        ),
    )
    return warehouse


def load_traffic_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the measure files into a copy of the fact table and return the newly added facts."""
    warehouse = _create_staged_warehouse(Inputs(spark, data_dir))
    commit_staged(warehouse)
    return cast_decimals_to_double(
        read_added_facts(warehouse).drop("date_chargement", "ts", "range_start")
    )


def resume_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a fact load after its first batch, resume it from the saved progress, and reconcile the line counts."""
    warehouse = _create_staged_warehouse(Inputs(spark, data_dir))
    commit_staged(warehouse, batches=3, stop_after=1)
    commit_staged(warehouse, batches=2)
    return reconcile_line_counts(warehouse)


def rejected_measure_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measure lines that the fact load rejects, each with its first rejection reason."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.new(spark)
    stage_lines(
        warehouse, parse_lines(inputs.measure_lines), inputs.places, inputs.events
    )
    return warehouse.quarantine(LINES).read().drop("raw_line")
