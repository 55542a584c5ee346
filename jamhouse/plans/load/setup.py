"""Initialise a warehouse: create its layers and tables, and seed the vehicle, event and sensor dimensions."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import StructType

from jamhouse.operators.conform import conform_to_schema, union_all
from jamhouse.operators.constraints import require_no_violations
from jamhouse.operators.dedupe import find_rows_to_insert
from jamhouse.session import run_concurrently
from jamhouse.sources import schemas, seeds
from jamhouse.sources.folders import Folder
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.warehouse import LAYERS, WAREHOUSE, Warehouse


class SeedDimension(NamedTuple):
    """A small, manually maintained dimension."""

    table: str
    schema: StructType
    key: str
    natural_key: tuple[str, ...]
    name: str


SEED_DIMENSIONS = (
    SeedDimension(
        "dim_vehicule",
        schemas.VEHICLES,
        "id_vehicule",
        ("code_vehicule",),
        "nom_vehicule",
    ),
    SeedDimension(
        "dim_evenement",
        schemas.EVENTS,
        "id_evenement",
        ("type_evenement", "sous_type"),
        "nom_evenement",
    ),
    SeedDimension(
        "dim_capteur", schemas.SENSORS, "id_capteur", ("code_capteur",), "nom_capteur"
    ),
)


def set_up_warehouse(
    warehouse: Warehouse,
    vehicles: DataFrame | None = None,
    events: DataFrame | None = None,
    sensors: DataFrame | None = None,
) -> None:
    """Create missing layers, tables and members, preserving existing data. Omitted dimensions use the default seeds."""
    spark = warehouse.spark
    for layer in LAYERS:
        Folder(spark, f"{warehouse.root}/{layer}").create()
    warehouse.facts.create(schemas.PARTITIONED_FACTS)
    warehouse.calendar.create(schemas.CALENDAR)
    warehouse.places.create(schemas.PLACES)
    warehouse.trips.create(schemas.TRIPS)
    members = (
        seeds.build_vehicle_seeds(spark) if vehicles is None else vehicles,
        seeds.build_event_seeds(spark) if events is None else events,
        seeds.build_sensor_seeds(spark) if sensors is None else sensors,
    )
    run_concurrently(
        spark,
        *(
            partial(add_members, warehouse, *pair)
            for pair in zip(SEED_DIMENSIONS, members)
        ),
    )


def add_members(warehouse: Warehouse, kind: SeedDimension, members: DataFrame) -> None:
    """Insert members whose natural key is new, keeping the lowest id among duplicates."""
    table = warehouse.table(WAREHOUSE, kind.table).create(kind.schema)
    existing = table.read()
    new_members = find_rows_to_insert(
        conform_to_schema(members, kind.schema), existing, kind.natural_key, kind.key
    )
    if table.version().folders:
        if new_members.isEmpty():
            return
        require_no_violations(
            new_members.join(existing, kind.key, "left_semi"),
            f"New members of {kind.table} reuse a stored id",
        )
    table.append(new_members)


def read_stored_members(warehouse: Warehouse, kind: SeedDimension) -> DataFrame:
    """Return the id, natural key and name of every stored member of a seed dimension."""
    members = warehouse.table(WAREHOUSE, kind.table).read()
    return members.select(
        lit(kind.table).alias("table_name"),
        col(kind.key).alias("member_id"),
        concat_ws("/", *kind.natural_key).alias("natural_key"),
        col(kind.name).alias("member_name"),
    )


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run setup twice on a new warehouse and return the stored dimension members. The second run is a no-op."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.new(spark)
    for _ in range(2):
        set_up_warehouse(warehouse, inputs.vehicles, inputs.events, inputs.sensors)
    return union_all(
        *(read_stored_members(warehouse, kind) for kind in SEED_DIMENSIONS)
    )
