"""Seed data for the vehicle, event and sensor dimensions, for cities without their own reference data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from jamhouse.functions import clock
from jamhouse.operators.conform import conform_to_schema
from jamhouse.sources import schemas

# Code, category, name, passenger-car equivalent, maximum urban speed, congestion impact, public transport flag.
VEHICLES = [
    ("BENDSKIN", "Deux-roues", "Bendskin (moto-taxi)", 0.5, 70, "FAIBLE", False),
    ("MOTO_PERSO", "Deux-roues", "Moto personnelle", 0.5, 80, "FAIBLE", False),
    ("TAXI_VILLE", "Véhicule léger", "Taxi ville (jaune)", 1.0, 60, "MOYEN", True),
    ("CLANDO", "Véhicule léger", "Taxi clandestin", 1.0, 60, "MOYEN", True),
    ("VOITURE", "Véhicule léger", "Voiture particulière", 1.0, 80, "MOYEN", False),
    ("MINIBUS", "Transport commun", "Minibus (Hiace)", 2.0, 60, "ELEVE", True),
    ("BUS_URBAIN", "Transport commun", "Bus urbain", 2.5, 50, "ELEVE", True),
    ("CAMION_LEGER", "Poids lourd", "Camion léger / Pickup", 2.0, 70, "ELEVE", False),
    (
        "CAMION_LOURD",
        "Poids lourd",
        "Camion lourd / Semi-remorque",
        3.5,
        50,
        "TRES_ELEVE",
        False,
    ),
    ("INCONNU", "Non classifié", "Type inconnu", 1.0, 60, "MOYEN", False),
]

# Type, subtype, name, traffic impact, assumed impact multiplier.
EVENTS = [
    ("NORMAL", "Aucun", "Aucun événement particulier", "NEUTRE", 1.0),
    ("METEO", "Ensoleillé", "Temps ensoleillé", "NEUTRE", 1.0),
    ("METEO", "Nuageux", "Temps nuageux sans pluie", "NEUTRE", 1.0),
    ("METEO", "Pluie légère", "Pluie légère", "DEGRADATION_FAIBLE", 1.2),
    ("METEO", "Pluie forte", "Pluie forte", "DEGRADATION_MODEREE", 1.6),
    ("METEO", "Orage", "Orage violent", "DEGRADATION_SEVERE", 2.0),
    ("METEO", "Inondation", "Inondation / Voie submergée", "BLOQUANT", 3.0),
    (
        "SPORT",
        "Match Lions",
        "Match Lions Indomptables (stade)",
        "DEGRADATION_SEVERE",
        1.8,
    ),
    ("SPORT", "Match local", "Match de football local", "DEGRADATION_MODEREE", 1.4),
    (
        "MARCHE",
        "Marché Mboppi",
        "Jour de grand marché Mboppi",
        "DEGRADATION_MODEREE",
        1.5,
    ),
    ("MARCHE", "Marché central", "Marché central", "DEGRADATION_MODEREE", 1.4),
    ("TRAVAUX", "Voirie", "Travaux sur voie", "DEGRADATION_MODEREE", 1.5),
    ("ACCIDENT", "Accident", "Accident de circulation", "DEGRADATION_SEVERE", 1.9),
    (
        "FETE",
        "Fête nationale",
        "20 Mai — Fête Nationale Cameroun",
        "DEGRADATION_SEVERE",
        1.7,
    ),
    ("MANIFESTATION", "Cortège", "Cortège officiel / Défilé", "BLOQUANT", 2.5),
]

# Code, name, type, provider, declared reliability in percent, measurement interval in minutes.
SENSORS = [
    ("OSM_API", "OpenStreetMap API", "API_GPS", "OpenStreetMap", 90, 5),
    ("METEO_API", "Open-Meteo API", "API_METEO", "Open-Meteo", 95, 60),
    ("SIM_PYTHON", "Générateur Python", "SIMULATION", "Script Python", 85, 5),
    ("INCONNU", "Source inconnue", "INCONNU", "Indéterminé", 50, 5),
]


def build_vehicle_seeds(spark: SparkSession, now: datetime | None = None) -> DataFrame:
    return conform_to_schema(
        _create_seed_df(spark, VEHICLES, schemas.VEHICLES),
        schemas.VEHICLES,
        date_chargement=clock.at(now),
    )


def build_event_seeds(spark: SparkSession, now: datetime | None = None) -> DataFrame:
    defaults = {
        "est_evenement_normal": col("type_evenement") == "NORMAL",
        "date_chargement": clock.at(now),
    }
    return conform_to_schema(
        _create_seed_df(spark, EVENTS, schemas.EVENTS), schemas.EVENTS, **defaults
    )


def build_sensor_seeds(spark: SparkSession, now: datetime | None = None) -> DataFrame:
    defaults = {"est_actif": True, "date_chargement": clock.at(now)}
    return conform_to_schema(
        _create_seed_df(spark, SENSORS, schemas.SENSORS), schemas.SENSORS, **defaults
    )


def _create_seed_df(
    spark: SparkSession, records: list[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame with the leading columns of ``schema``, assigning surrogate keys starting at 1."""
    rows = [(surrogate_key, *record) for surrogate_key, record in enumerate(records, 1)]
    return spark.createDataFrame(rows, schema.names[: len(rows[0])])
