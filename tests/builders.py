"""Test data builders: each row specifies only the relevant values, and the rest use realistic defaults."""

import json
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DecimalType, StructType

from jamhouse.sources import schemas

LOADED_AT = "2024-01-02 06:00"


class RowBuilder:
    """Builds rows for one table. The first column auto-increments from 1 unless specified."""

    def __init__(self, schema: StructType, **defaults):
        self.schema, self.defaults = schema, defaults

    def table(self, *rows: dict) -> pa.Table:
        filled = [
            {self.schema.names[0]: row_id, **self.defaults, **row}
            for row_id, row in enumerate(rows, 1)
        ]
        typed = [
            {
                name: _cast_value(value, self.schema[name].dataType)
                for name, value in row.items()
            }
            for row in filled
        ]
        return pa.Table.from_pylist(typed, to_arrow_schema(self.schema.toNullable()))

    def __call__(self, spark: SparkSession, *rows: dict) -> DataFrame:
        return spark.createDataFrame(self.table(*rows), self.schema.toNullable())


def _cast_value(value, kind: DataType):
    if value is not None and isinstance(kind, DecimalType):
        return round(Decimal(str(value)), kind.scale)
    if isinstance(value, str) and kind in (schemas.TIME, schemas.DATE):
        return (datetime if kind == schemas.TIME else date).fromisoformat(value)
    return value


def key(moment: str | datetime) -> int:
    """Return the time dimension key for a timestamp."""
    return int(datetime.fromisoformat(str(moment)).strftime("%Y%m%d%H%M"))


def make_linestring(*points: tuple[float, float]) -> list[dict]:
    return [{"lon": lon, "lat": lat} for lon, lat in points]


def make_weather_body(times: list, **overrides: list | None) -> str:
    """Build a weather JSON document. Unspecified arrays default to calm weather; pass None to omit one."""
    defaults = {
        "temperature_2m": 25.0,
        "precipitation": 0.0,
        "rain": 0.0,
        "relative_humidity_2m": 80,
        "windspeed_10m": 5.0,
        "weathercode": 0,
        "visibility": 9000.0,
        "cloudcover": 10,
    }
    hourly = {
        "time": times,
        **{name: [value] * len(times) for name, value in defaults.items()},
        **overrides,
    }
    non_null_arrays = {
        name: array for name, array in hourly.items() if array is not None
    }
    return json.dumps({"latitude": 4.25, "hourly": non_null_arrays})


HEADER_LINE = ",".join(schemas.MEASURE_FILE.names)
_VALID_FIELDS = {
    "date_heure": "2024-03-04 08:00:00",
    "code_segment": "OSM_1_2_0",
    "nom_segment": "Rue A",
    "type_route": "Piste",
    "condition_meteo": "Nuageux",
    "pluie_mm": 0.0,
    "temperature_c": 25.0,
    "volume_vehicules": 10,
    "vitesse_moyenne_kmh": 16.0,
    "vitesse_libre_kmh": 20.0,
    "indice_congestion": 1.25,
    "niveau_service": "B",
    "densite_vehicules_km": 10.0,
    "temps_parcours_min": 3.75,
    "temps_reference_min": 3.0,
    "delai_supplementaire_min": 0.75,
    "longueur_bouchon_km": 0.0,
    "flag_incident": False,
    "lat_centre": 4.2,
    "lon_centre": 9.0,
}


def make_measure_line(**overrides) -> str:
    """Build a measurement CSV line from valid defaults and the given field overrides."""
    return ",".join(map(str, (_VALID_FIELDS | overrides).values()))


edges = RowBuilder(
    schemas.ROAD_EDGES,
    u=1,
    v=2,
    edge_key=0,
    length_m=1000.0,
    vertices=make_linestring((9.0, 4.2), (9.01, 4.2)),
)
rules = RowBuilder(schemas.DISTRICT_RULES, est_critique=True)
documents = RowBuilder(schemas.WEATHER_DOCUMENTS, fetched_at=LOADED_AT)
lines = RowBuilder(schemas.MEASURE_LINES, file_name="a.csv")
reports = RowBuilder(
    schemas.EVENT_REPORTS,
    id_evenement=1,
    latitude=4.2,
    longitude=9.0,
    starts_at="2024-03-04 08:00",
)
readings = RowBuilder(
    schemas.READINGS,
    code_segment="OSM_1_2_0",
    date_heure="2024-03-04 08:00",
    volume_vehicules=10,
    indice_congestion=1.25,
    flag_incident=False,
    code_capteur="SIM_PYTHON",
    received_at="2024-03-05 00:00",
)
facts = RowBuilder(
    schemas.FACTS,
    id_temps=202403040800,
    id_lieu=1,
    id_vehicule=1,
    id_evenement=1,
    id_capteur=1,
    volume_vehicules=10,
    volume_pce=10,
    vitesse_moyenne_kmh=16,
    vitesse_libre_kmh=20,
    indice_congestion=1.25,
    niveau_service="B",
    longueur_bouchon_km=0,
    temps_parcours_min=3.75,
    temps_reference_min=3,
    delai_supplementaire_min=0.75,
    flag_incident=False,
    flag_donnee_manquante=False,
    date_chargement=LOADED_AT,
)
places = RowBuilder(
    schemas.PLACES,
    code_segment="OSM_1_2_0",
    nom_segment="Rue A",
    axe_principal="Rue A",
    quartier="Ville",
    arrondissement="Ville 5e",
    latitude_centre=4.2,
    longitude_centre=9.0,
    longueur_km=1,
    nombre_voies=2,
    type_route="Rue secondaire",
    capacite_vehicules_h=1600,
    a_feux_circulation=False,
    a_rond_point=False,
    est_pont=False,
    est_axe_critique=False,
    date_debut_validite="2022-01-01",
    est_actif=True,
    version=1,
    date_chargement=LOADED_AT,
)
events = RowBuilder(
    schemas.EVENTS,
    type_evenement="METEO",
    sous_type="Nuageux",
    nom_evenement="Ciel",
    impact_trafic="NEUTRE",
    coefficient_impact=1,
    est_evenement_normal=False,
    date_chargement=LOADED_AT,
)
vehicles = RowBuilder(
    schemas.VEHICLES,
    code_vehicule="INCONNU",
    categorie="Sans classe",
    nom_vehicule="Inconnu",
    coefficient_pce=1,
    vitesse_max_urbain_kmh=60,
    impact_congestion="MOYEN",
    est_transport_commun=False,
    date_chargement=LOADED_AT,
)
sensors = RowBuilder(
    schemas.SENSORS,
    code_capteur="SIM_PYTHON",
    nom_capteur="Fichiers",
    type_capteur="SIMULATION",
    source_donnee="Bureau",
    fiabilite_pct=80,
    frequence_mesure_min=5,
    est_actif=True,
    date_chargement=LOADED_AT,
)
trips = RowBuilder(
    schemas.TRIPS,
    code_trajet="OD",
    quartier_origine="Nord",
    arrondissement_origine="1er",
    quartier_destination="Sud",
    arrondissement_destination="2e",
    distance_km=5,
    duree_reference_min=10,
    nombre_segments=4,
    est_trajet_principal=True,
    date_debut_validite="2022-01-01",
    est_actif=True,
    version=1,
)
