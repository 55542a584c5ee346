"""Explicit schemas for all input and stored tables. Schema inference is never used."""

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
SMALLINT = ShortType()
DOUBLE = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
DEGREES = DecimalType(10, 7)
TAGS = ArrayType(TEXT)


def _nullable_schema(**columns: DataType) -> StructType:
    """Build a schema in which every column is nullable."""
    return _required_schema(optional=columns, **columns)


def _required_schema(optional: Collection[str] = (), **columns: DataType) -> StructType:
    """Build a schema in which only the ``optional`` columns are nullable."""
    return StructType(
        [StructField(name, dtype, name in optional) for name, dtype in columns.items()]
    )


ROAD_EDGES = _nullable_schema(
    edge_seq=BIGINT,
    u=BIGINT,
    v=BIGINT,
    edge_key=BIGINT,
    highway=TAGS,
    lanes=TAGS,
    road_name=TAGS,
    length_m=DOUBLE,
    vertices=ArrayType(_nullable_schema(lon=DOUBLE, lat=DOUBLE)),
)

DISTRICT_RULES = _nullable_schema(
    rule_order=BIGINT,
    mot_cle=TEXT,
    quartier=TEXT,
    arrondissement=TEXT,
    est_critique=FLAG,
)

WEATHER_DOCUMENTS = _nullable_schema(doc_id=BIGINT, fetched_at=TIME, body=TEXT)

READINGS = _nullable_schema(
    reading_id=BIGINT,
    code_segment=TEXT,
    date_heure=TIME,
    volume_vehicules=INT,
    indice_congestion=DOUBLE,
    flag_incident=FLAG,
    code_capteur=TEXT,
    received_at=TIME,
)

MEASURE_LINES = _nullable_schema(line_id=BIGINT, file_name=TEXT, raw_line=TEXT)

EVENT_REPORTS = _nullable_schema(
    report_id=BIGINT,
    id_evenement=BIGINT,
    lieu_evenement=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    starts_at=TIME,
    ends_at=TIME,
    description=TEXT,
)

SEGMENT_FILE = _nullable_schema(
    code_segment=TEXT,
    nom_segment=TEXT,
    type_route=TEXT,
    longueur_km=DOUBLE,
    nombre_voies=BIGINT,
    capacite_vehicules_h=BIGINT,
    lat_debut=DOUBLE,
    lon_debut=DOUBLE,
    lat_fin=DOUBLE,
    lon_fin=DOUBLE,
    lat_centre=DOUBLE,
    lon_centre=DOUBLE,
    est_axe_critique=FLAG,
    source_donnee=TEXT,
    date_extraction=TEXT,
)

MEASURE_FILE = _nullable_schema(
    date_heure=TIME,
    code_segment=TEXT,
    nom_segment=TEXT,
    type_route=TEXT,
    condition_meteo=TEXT,
    pluie_mm=DOUBLE,
    temperature_c=DOUBLE,
    volume_vehicules=INT,
    vitesse_moyenne_kmh=DOUBLE,
    vitesse_libre_kmh=DOUBLE,
    indice_congestion=DOUBLE,
    niveau_service=TEXT,
    densite_vehicules_km=DOUBLE,
    temps_parcours_min=DOUBLE,
    temps_reference_min=DOUBLE,
    delai_supplementaire_min=DOUBLE,
    longueur_bouchon_km=DOUBLE,
    flag_incident=FLAG,
    lat_centre=DOUBLE,
    lon_centre=DOUBLE,
)

FACTS = _required_schema(
    id_fait=BIGINT,
    id_temps=BIGINT,
    id_lieu=BIGINT,
    id_vehicule=BIGINT,
    id_evenement=BIGINT,
    id_trajet=BIGINT,
    id_capteur=BIGINT,
    volume_vehicules=INT,
    volume_pce=DecimalType(10, 2),
    densite_vehicules_km=DecimalType(10, 3),
    vitesse_moyenne_kmh=DecimalType(8, 2),
    vitesse_libre_kmh=DecimalType(8, 2),
    indice_congestion=DecimalType(8, 4),
    niveau_service=TEXT,
    longueur_bouchon_km=DecimalType(8, 3),
    temps_parcours_min=DecimalType(8, 2),
    temps_reference_min=DecimalType(8, 2),
    delai_supplementaire_min=DecimalType(8, 2),
    flag_incident=FLAG,
    flag_donnee_manquante=FLAG,
    date_chargement=TIME,
    batch_id=TEXT,
    optional=("id_trajet", "densite_vehicules_km", "batch_id"),
)

PARTITIONED_FACTS = StructType([*FACTS, *_required_schema(ts=TIME, range_start=DATE)])

CALENDAR = _required_schema(
    id_temps=BIGINT,
    date_complete=DATE,
    date_heure=TIME,
    annee=INT,
    trimestre=INT,
    mois=INT,
    nom_mois=TEXT,
    semaine_annee=INT,
    jour_mois=INT,
    jour_semaine=INT,
    nom_jour=TEXT,
    heure=INT,
    minute=INT,
    est_weekend=FLAG,
    est_jour_ferie=FLAG,
    nom_jour_ferie=TEXT,
    tranche_horaire=TEXT,
    est_heure_pointe=FLAG,
    saison=TEXT,
    date_creation=TIME,
    optional=("nom_jour_ferie",),
)

_COORDINATES = [
    f"{axis}_{point}"
    for point in ("debut", "fin", "centre")
    for axis in ("latitude", "longitude")
]

PLACES = _required_schema(
    id_lieu=BIGINT,
    code_segment=TEXT,
    nom_segment=TEXT,
    axe_principal=TEXT,
    quartier=TEXT,
    arrondissement=TEXT,
    **dict.fromkeys(_COORDINATES, DEGREES),
    longueur_km=DecimalType(8, 3),
    nombre_voies=SMALLINT,
    type_route=TEXT,
    capacite_vehicules_h=INT,
    a_feux_circulation=FLAG,
    a_rond_point=FLAG,
    est_pont=FLAG,
    est_axe_critique=FLAG,
    zone_type=TEXT,
    date_debut_validite=DATE,
    date_fin_validite=DATE,
    est_actif=FLAG,
    version=SMALLINT,
    date_chargement=TIME,
    optional=(*_COORDINATES, "capacite_vehicules_h", "zone_type", "date_fin_validite"),
)

EVENTS = _required_schema(
    id_evenement=BIGINT,
    type_evenement=TEXT,
    sous_type=TEXT,
    nom_evenement=TEXT,
    impact_trafic=TEXT,
    coefficient_impact=DecimalType(4, 2),
    rayon_impact_km=DecimalType(5, 2),
    est_evenement_normal=FLAG,
    date_chargement=TIME,
    optional=("rayon_impact_km",),
)

VEHICLES = _required_schema(
    id_vehicule=BIGINT,
    code_vehicule=TEXT,
    categorie=TEXT,
    nom_vehicule=TEXT,
    coefficient_pce=DecimalType(4, 2),
    vitesse_max_urbain_kmh=SMALLINT,
    impact_congestion=TEXT,
    est_transport_commun=FLAG,
    date_chargement=TIME,
)

SENSORS = _required_schema(
    id_capteur=BIGINT,
    code_capteur=TEXT,
    nom_capteur=TEXT,
    type_capteur=TEXT,
    source_donnee=TEXT,
    fiabilite_pct=SMALLINT,
    frequence_mesure_min=SMALLINT,
    est_actif=FLAG,
    date_chargement=TIME,
)

TRIPS = _required_schema(
    id_trajet=BIGINT,
    code_trajet=TEXT,
    quartier_origine=TEXT,
    arrondissement_origine=TEXT,
    quartier_destination=TEXT,
    arrondissement_destination=TEXT,
    distance_km=DecimalType(8, 3),
    duree_reference_min=DecimalType(8, 2),
    nombre_segments=SMALLINT,
    est_trajet_principal=FLAG,
    date_debut_validite=DATE,
    date_fin_validite=DATE,
    est_actif=FLAG,
    version=SMALLINT,
    optional=("date_fin_validite",),
)

# Natural keys: one fact per time slot and place, and one event per type and subtype.
FACT_GRAIN = ["id_temps", "id_lieu"]
EVENT_NATURAL_KEY = ["type_evenement", "sous_type"]

# Maximum length in characters of stored string columns, by column name.
MAX_TEXT_LENGTHS = {
    "code_segment": 50,
    "nom_segment": 200,
    "axe_principal": 150,
    "quartier": 100,
    "arrondissement": 100,
    "type_route": 50,
    "zone_type": 50,
    "type_evenement": 50,
    "sous_type": 100,
    "nom_evenement": 200,
    "impact_trafic": 20,
    "code_vehicule": 20,
    "categorie": 50,
    "nom_vehicule": 100,
    "impact_congestion": 20,
    "code_capteur": 50,
    "nom_capteur": 150,
    "type_capteur": 50,
    "source_donnee": 100,
    "code_trajet": 50,
    "quartier_origine": 100,
    "arrondissement_origine": 100,
    "quartier_destination": 100,
    "arrondissement_destination": 100,
    "niveau_service": 1,
    "batch_id": 50,
}
