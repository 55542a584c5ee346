"""Storage locations and layout of the warehouse tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from jamhouse.session import new_scratch_path
from jamhouse.settings import DEFAULT_SETTINGS, Settings
from jamhouse.sources.files import CSV, PARQUET, PARQUET_BY_PLACE, FileFormat
from jamhouse.sources.folders import Folder
from jamhouse.sources.tables import Table

STAGING, WAREHOUSE, DATAMART = LAYERS = ("staging", "warehouse", "datamart")


class StarSchema(NamedTuple):
    """The fact table and the stored dimensions that a job needs. The time dimension is derived from ``id_temps``."""

    facts: DataFrame
    places: DataFrame | None = None
    events: DataFrame | None = None
    vehicles: DataFrame | None = None
    sensors: DataFrame | None = None
    trips: DataFrame | None = None


@dataclass(frozen=True)
class Warehouse:
    """Three layers under one root: staging (intermediate files and rejected rows), the star schema and data marts."""

    spark: SparkSession
    root: str
    settings: Settings = DEFAULT_SETTINGS

    @classmethod
    def new(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(
        self,
        layer: str,
        name: str,
        partition_by: str | None = None,
        file_format: FileFormat = PARQUET,
        **layout: Sequence[str],
    ) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{layer}/{name}",
            partition_by,
            file_format,
            **layout,
        )

    def stored_tables(self) -> dict[str, Table]:
        """Discover all tables in storage, keyed by path within their layer. Use only for reads and statistics."""
        root, tables = Folder(self.spark, self.root), {}
        pending = [
            (layer, name) for layer in LAYERS for name in root.names(f"{layer}/*")
        ]
        while pending:
            layer, name = pending.pop(0)
            entries = root.names(f"{layer}/{name}/*")
            if any(
                entry == "_versions" or entry.startswith("write=") for entry in entries
            ):
                tables[name] = self.table(layer, name)
            else:
                pending += ((layer, f"{name}/{entry}") for entry in entries)
        return tables

    def hand_off(self, name: str) -> Table:
        """Return a CSV staging table for downstream stages or external tools."""
        return self.table(STAGING, name, file_format=CSV)

    def quarantine(self, name: str) -> Table:
        """Return the table of rows rejected by the latest run of a stage."""
        return self.table(STAGING, f"rejets_{name}")

    def mart(self, name: str, partition_by: str | None = None) -> Table:
        return self.table(DATAMART, name, partition_by)

    @property
    def facts(self) -> Table:
        """The fact table, partitioned by week and incident flag, with each file sorted by place and time."""
        layout = {"divide_by": ["flag_incident"], "sort_by": ["id_lieu", "id_temps"]}
        return self.table(
            WAREHOUSE, "fait_trafic", "range_start", PARQUET_BY_PLACE, **layout
        )

    @property
    def calendar(self) -> Table:
        return self.table(WAREHOUSE, "dim_temps")

    @property
    def places(self) -> Table:
        return self.table(WAREHOUSE, "dim_lieu")

    @property
    def events(self) -> Table:
        return self.table(WAREHOUSE, "dim_evenement")

    @property
    def vehicles(self) -> Table:
        return self.table(WAREHOUSE, "dim_vehicule")

    @property
    def sensors(self) -> Table:
        return self.table(WAREHOUSE, "dim_capteur")

    @property
    def trips(self) -> Table:
        return self.table(WAREHOUSE, "dim_trajet")

    @property
    def star_tables(self) -> tuple[Table, ...]:
        return (
            self.facts,
            self.places,
            self.events,
            self.vehicles,
            self.sensors,
            self.trips,
        )

    @property
    def star(self) -> StarSchema:
        return StarSchema(*(table.read() for table in self.star_tables))
