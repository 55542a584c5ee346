"""Read job inputs from a folder of ``<table>.parquet`` datasets or from a warehouse root."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jamhouse.sources import schemas
from jamhouse.sources.folders import Folder
from jamhouse.sources.tables import Table
from jamhouse.sources.warehouse import WAREHOUSE, StarSchema


@dataclass(frozen=True)
class Inputs:
    """Reads each table with its declared schema. Columns missing from a file are read as null."""

    spark: SparkSession
    folder: str

    @cached_property
    def _stored_tables(self) -> list[str]:
        return Folder(self.spark, self.folder).names(f"{WAREHOUSE}/*")

    def _read(self, name: str, schema: StructType) -> DataFrame:
        if name in self._stored_tables:
            return (
                Table(self.spark, f"{self.folder}/{WAREHOUSE}/{name}")
                .read()
                .select(schema.names)
            )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @property
    def road_edges(self) -> DataFrame:
        return self._read("road_edges", schemas.ROAD_EDGES)

    @property
    def district_rules(self) -> DataFrame:
        return self._read("district_rules", schemas.DISTRICT_RULES)

    @property
    def weather_documents(self) -> DataFrame:
        return self._read("weather_docs", schemas.WEATHER_DOCUMENTS)

    @property
    def readings(self) -> DataFrame:
        return self._read("traffic_readings", schemas.READINGS)

    @property
    def measure_lines(self) -> DataFrame:
        return self._read("measure_lines", schemas.MEASURE_LINES)

    @property
    def event_reports(self) -> DataFrame:
        return self._read("event_reports", schemas.EVENT_REPORTS)

    @property
    def facts(self) -> DataFrame:
        return self._read("fait_trafic", schemas.FACTS)

    @property
    def places(self) -> DataFrame:
        return self._read("dim_lieu", schemas.PLACES)

    @property
    def events(self) -> DataFrame:
        return self._read("dim_evenement", schemas.EVENTS)

    @property
    def vehicles(self) -> DataFrame:
        return self._read("dim_vehicule", schemas.VEHICLES)

    @property
    def sensors(self) -> DataFrame:
        return self._read("dim_capteur", schemas.SENSORS)

    @property
    def trips(self) -> DataFrame:
        return self._read("dim_trajet", schemas.TRIPS)

    @property
    def calendar(self) -> DataFrame | None:
        """The calendar dimension, or None if it is not stored. It is optional for reports."""
        if "dim_temps" in self._stored_tables or Folder(self.spark, self.folder).names(
            "dim_temps.parquet"
        ):
            return self._read("dim_temps", schemas.CALENDAR)
        return None

    @property
    def star(self) -> StarSchema:
        return StarSchema(
            self.facts,
            self.places,
            self.events,
            self.vehicles,
            self.sensors,
            self.trips,
        )
