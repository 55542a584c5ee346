"""Synthetic test dataset for a small town, covering the edge cases that the jobs must handle.

The data is skewed: one place has a third of the facts and one segment a third of the readings. Their time series
cross day, month, year and partition boundaries, as well as the European daylight saving time gap.
"""

import random
from datetime import datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow.parquet as pq

from tests import builders as build

GRID_SIZE = 6
HOT_SEGMENT_CODE = "OSM_0_1_0"
ROAD_NAMES = [
    None,
    [],
    [None, "Rue Nord"],
    ["Rue NORD", "Autre"],
    ["Axe Sud-Nord"],
    ["Rue du Sud"],
    ["Allée de l'Été"],
    [
        "Alle\N{COMBINING ACUTE ACCENT}e de l'E\N{COMBINING ACUTE ACCENT}te\N{COMBINING ACUTE ACCENT}"
    ],
    [' Rue "A", dite B\\ '],
    ["Transports \N{AUTOMOBILE}" * 3],
    [""],
    ["deux\nlignes"],
    ["a.c (ouest)"],
]
LANES = [
    None,
    [],
    ["3.7"],
    ["4", "2"],
    ["2;3"],
    [" 3 "],
    ["nan"],
    ["3d"],
    [""],
    ["0"],
    ["1e2"],
]
ROAD_CLASSES = [
    ["trunk", "service"],
    ["primary"],
    ["primary_link"],
    ["service"],
    None,
    [],
    ["residential"],
]
WINDOW_STARTS = [
    "2023-12-31 22:00",
    "2024-02-28 22:30",
    "2024-03-01 05:00",
    "2024-03-08 05:30",
    "2024-03-31 01:00",
    "2024-05-01 15:00",
    "2024-06-30 22:00",
    "2024-10-31 22:00",
]
CONGESTION_INDICES = [
    0,
    1,
    1.1099,
    1.11,
    1.43,
    1.4299,
    2,
    2.0001,
    2.4999,
    2.5,
    2.5,
    2.75,
    3.9999,
    4,
    4,
    31.2345,
]


def write_edge_case_dataset(output_dir: Path) -> str:
    rng = random.Random(7)
    edges = _make_edges(rng)
    places = _places(rng, edges)
    facts = _make_facts(rng, len(places))
    tables = {
        "road_edges": build.edges.table(*edges),
        "district_rules": _make_rules(),
        "weather_docs": build.documents.table(*_make_documents(rng)),
        "traffic_readings": build.readings.table(*_make_readings(rng, places)),
        "measure_lines": build.lines.table(*_make_lines(rng, places, facts)),
        "fait_trafic": build.facts.table(*facts),
        "dim_lieu": build.places.table(*places),
        "event_reports": build.reports.table(*_make_reports(rng)),
        "dim_evenement": _make_events(),
        "dim_vehicule": build.vehicles.table(
            {},
            {"code_vehicule": "BUS", "categorie": "Bus", "coefficient_pce": 2.5},
            {"code_vehicule": "BUS"},
        ),
        "dim_capteur": build.sensors.table(
            {}, {"code_capteur": "CAM", "fiabilite_pct": 101}, {"code_capteur": "CAM"}
        ),
        "dim_trajet": build.trips.table(
            {}, {"duree_reference_min": 12.5, "version": 2}, {"quartier_origine": "Sud"}
        ),
    }
    for name, table in tables.items():
        pq.write_table(
            table.take(rng.sample(range(len(table)), len(table))),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime.fromisoformat(rng.choice(WINDOW_STARTS)) + timedelta(
        minutes=5 * rng.randrange(40)
    )


def _segment_code(edge: dict) -> str:
    return f"OSM_{edge['u']}_{edge['v']}_{edge.get('edge_key', 0)}"


def _make_rules():
    return build.rules.table(
        {"mot_cle": "nord", "quartier": "Nord", "arrondissement": "1er"},
        {
            "mot_cle": "sud",
            "quartier": "Sud",
            "arrondissement": "2e",
            "est_critique": False,
        },
        {"mot_cle": "été"},
        {"mot_cle": "port", "quartier": "Port", "arrondissement": "2e"},
        {"mot_cle": "a.c (o", "quartier": "Ouest", "arrondissement": "3e"},
        {"mot_cle": "île", "quartier": "Île", "arrondissement": "3e"},
    )


def _make_events():
    subtypes = ["Nuageux", "Ensoleillé", "Pluie légère", "Pluie forte", "Orage"]
    return build.events.table(
        *(
            {"sous_type": subtype, "coefficient_impact": 1 + i / 4}
            for i, subtype in enumerate(subtypes)
        ),
        {
            "sous_type": "Pluie le\N{COMBINING ACUTE ACCENT}gere",
            "date_chargement": "2024-05-01",
        },
        {
            "sous_type": "Orage",
            "coefficient_impact": 2.2,
            "nom_evenement": "Orage révisé",
        },
        {
            "type_evenement": "SPORT",
            "sous_type": "Finale",
            "rayon_impact_km": 1.5,
            "date_chargement": "2024-06-01",
        },
        {
            "type_evenement": "SPORT",
            "sous_type": "Finale",
            "rayon_impact_km": 0.4,
            "coefficient_impact": 1.9,
        },
        {"type_evenement": "FETE", "sous_type": "Sans faits", "rayon_impact_km": 0},
    )


def _make_edges(rng: random.Random) -> list[dict]:
    """Build a grid with many equal-cost paths and a few one-way streets, plus disconnected and anomalous edges."""

    def get_coordinates(node: int) -> tuple[float, float]:
        return 9 + node % GRID_SIZE / 200, 4.2 + node // GRID_SIZE / 200

    pairs = [(node, node + 1) for node in range(GRID_SIZE**2) if (node + 1) % GRID_SIZE]
    pairs += [(node, node + GRID_SIZE) for node in range(GRID_SIZE**2 - GRID_SIZE)]
    pairs += [(v, u) for u, v in pairs if rng.random() < 0.85]
    grid = [
        {
            "u": u,
            "v": v,
            "road_name": name,
            "lanes": lanes,
            "highway": highway,
            "length_m": rng.choice([300.0, 300.0, 500.0, 500.0, 50.5]),
            "vertices": build.make_linestring(
                get_coordinates(u), get_coordinates(u), get_coordinates(v)
            ),
        }
        for (u, v), name, lanes, highway in zip(
            pairs, cycle(ROAD_NAMES), cycle(LANES), cycle(ROAD_CLASSES)
        )
    ]
    return [
        *grid,
        {**grid[3], "road_name": ["Doublon"], "length_m": 1.0},
        {**grid[4], "edge_key": 1},
        {
            "u": 7,
            "v": 7,
            "length_m": 0.0,
            "vertices": build.make_linestring(get_coordinates(7), get_coordinates(7)),
        },
        {"u": -5, "v": 100, "road_name": ["Tour de l'île"]},
        {"u": 100, "v": 101, "road_name": ["x" * 151]},
        {"u": 101, "v": 100, "road_name": ["é" * 201], "lanes": ["40000"]},
        {"u": 200, "v": 200, "length_m": 99_999_999.5},
        {"u": 300, "v": 301, "length_m": 1e15},
        {"u": 2**62, "v": 2**62 + 1, "edge_key": 2**40},
    ]


def _places(rng: random.Random, edges: list[dict]) -> list[dict]:
    current_places = [
        {
            "code_segment": _segment_code(edge),
            "nom_segment": rng.choice(["Rue A", "rue a", "Rue A "]),
            "axe_principal": (edge["road_name"] or [None])[0] or "Segment sans nom",
            "quartier": rng.choice(["Ville", "Ville", "Nord", "Île", "île", ""]),
            "arrondissement": rng.choice(["1er", "2e"]),
            "type_route": rng.choice(
                ["Rue secondaire", "Rue secondaire", "Voie rapide", "Piste", "Pont"]
            ),
            "longueur_km": round(edge["length_m"] + 0.1) / 1000,
            "capacite_vehicules_h": rng.choice([240, 240, 1600, 0, None]),
            "latitude_centre": rng.choice(
                [edge["vertices"][0]["lat"] + 5e-7] * 5 + [None]
            ),
            "longitude_centre": edge["vertices"][0]["lon"],
            "est_axe_critique": rng.random() < 0.5,
            "est_actif": rng.random() < 0.85,
        }
        for edge in edges[:90]
    ]
    current_places[0] |= {
        "est_actif": True,
        "est_axe_critique": True,
        "capacite_vehicules_h": 240,
    }
    validity_dates = ["2022-01-01", "2024-02-29", "2024-03-01", "2024-07-01"]
    versions = [
        {
            **rng.choice(current_places[:6]),
            "date_debut_validite": rng.choice(validity_dates),
            "date_fin_validite": rng.choice([None, *validity_dates]),
            "est_actif": rng.random() < 0.5,
            "version": rng.randint(1, 3),
        }
        for _ in range(25)
    ]
    extra_places = [
        {"code_segment": code}
        for code in ("PONT", "OSM_900_901_0", "OSM_100_101_0", "OSM_7_7_0")
    ]
    return [*current_places, *versions, *extra_places]


def _make_facts(rng: random.Random, num_places: int) -> list[dict]:
    def make_fact(place_id: int) -> dict:
        return {
            "id_lieu": place_id,
            "id_temps": build.key(_random_timestamp(rng)),
            "id_vehicule": rng.choice([1, 2, 3, 99]),
            "id_evenement": rng.choice([*range(1, 10), 99]),
            "id_trajet": rng.choice([None, None, 1, 2, 3, 99]),
            "id_capteur": rng.choice([1, 2, 99]),
            "volume_vehicules": rng.choice([-1, 0, 5, 17, 17, 40]),
            "vitesse_moyenne_kmh": rng.choice([-1, 2, 12.25, 12.35, 69.95]),
            "vitesse_libre_kmh": rng.choice([0, 20, 70]),
            "densite_vehicules_km": rng.choice([None, -1, 0, 25.5, 120]),
            "indice_congestion": rng.choice(CONGESTION_INDICES),
            "niveau_service": rng.choice("ABCDEFFGe"),
            "longueur_bouchon_km": rng.choice([0, 0.001, 1.234]),
            "delai_supplementaire_min": rng.choice([-0.5, 0.74, 0.75, 0.77, 10.5]),
            "flag_incident": rng.random() < 0.05,
            "flag_donnee_manquante": rng.random() < 0.05,
            "date_chargement": rng.choice(
                ["2024-11-30 23:59:59", "2024-12-01 00:00", build.LOADED_AT]
            ),
            "batch_id": rng.choice([None, "LOT"]),
        }

    other_ids = [*range(2, 20), *range(30, 40), *range(num_places - 12, num_places + 2)]
    boundary_facts = [
        {"id_lieu": 2, "id_temps": key} for key in (202312310000, 202501010000)
    ]
    return [
        *(make_fact(1) for _ in range(800)),
        *(make_fact(rng.choice(other_ids)) for _ in range(1600)),
        *boundary_facts,
    ]


def _make_documents(rng: random.Random) -> list[dict]:
    def make_body(start: str, **overrides) -> str:
        start_hour = datetime.fromisoformat(start).replace(minute=0)
        times = [
            f"{start_hour + timedelta(hours=offset):%Y-%m-%dT%H:%M}"
            for offset in (-3, -2, -1, 0, 1, 1, 3)
        ]
        times += [None, "2024-02-30T01:00", "hier"]
        choices = {
            "rain": [None, 0, 0.1, 0.2, 2.5, 2.6, 10, 10.1],
            "weathercode": [None, 0, 3, 45, 95],
            "temperature_2m": [None, 21, 30.5],
        }
        sampled = {
            name: rng.choices(values, k=len(times)) for name, values in choices.items()
        }
        return build.make_weather_body(times, **sampled | overrides)

    valid = [
        {"body": make_body(start), "fetched_at": rng.choice(WINDOW_STARTS[:2])}
        for start in WINDOW_STARTS * 3
    ]
    start = WINDOW_STARTS[0]
    malformed = [
        None,
        "",
        "<html>",
        "[]",
        make_body(start)[:-9],
        make_body(start, rain=[1.0]),
        make_body(start, cloudcover=None),
    ]
    malformed += [
        make_body(start, rain=["beaucoup"] * 10),
        make_body(start, cloudcover=[0.5] * 10),
        make_body(start) + " fin",
    ]
    return [
        *valid,
        {"body": build.make_weather_body([])},
        *({"body": text, "fetched_at": "2025-01-01"} for text in malformed),
    ]


def _make_readings(rng: random.Random, places: list[dict]) -> list[dict]:
    codes = [place["code_segment"] for place in places[1:12] + places[-4:]] + [
        None,
        "osm_0_1_0",
        "X" * 51,
    ]
    delays = [
        timedelta(0),
        timedelta(hours=1),
        timedelta(seconds=3601),
        timedelta(7),
        timedelta(7, 1),
        timedelta(0, -1),
    ]

    def make_reading(reading_id: int) -> dict:
        event_time = _random_timestamp(rng) + timedelta(
            seconds=rng.choice([0, 0, 0, 0, 0.5, 45, 60])
        )
        edge_case_indices = [
            None,
            float("nan"),
            float("inf"),
            -1,
            9999.99996,
            10000,
            1e-5,
        ]
        return {
            "reading_id": reading_id,
            "code_segment": (
                HOT_SEGMENT_CODE if rng.random() < 0.34 else rng.choice(codes)
            ),
            "date_heure": rng.choices(
                [event_time, None, "2000-01-01", "2027-01-01"], [40, 1, 1, 1]
            )[0],
            "received_at": event_time + rng.choice(delays),
            "volume_vehicules": rng.choices(
                [0, 7, 33, -1, None, 2**31 - 1], [9, 9, 9, 1, 1, 1]
            )[0],
            "indice_congestion": rng.choice(CONGESTION_INDICES * 4 + edge_case_indices),
            "flag_incident": rng.choice([True, False, False, None]),
            "code_capteur": rng.choice(["SIM_PYTHON", "CAM", "cam", None]),
        }

    unique_readings = [
        make_reading(reading_id)
        for reading_id in rng.sample(range(-(2**40), 2**62), 1500)
    ]
    return [
        *unique_readings,
        *rng.choices(unique_readings, k=150),
        *[unique_readings[0]] * 200,
    ]


def _make_lines(
    rng: random.Random, places: list[dict], facts: list[dict]
) -> list[dict]:
    edge_cases = {
        "date_heure": [
            "",
            "2024-02-30 08:00:00",
            "04/03/2024 08:00",
            "2024-03-04 08:01:00",
            "2027-01-01 00:00:00",
        ],
        "code_segment": [
            "",
            "inconnu",
            f" {HOT_SEGMENT_CODE}",
            f'"{HOT_SEGMENT_CODE}"',
        ],
        "nom_segment": [
            '"Rue ""A"", B"',
            "barre\\",
            '"barre\\"',
            '"ouvert',
            'a"b',
            '""',
            "x" * 5000,
        ],
        "condition_meteo": ["", "Neige", "Ensoleillé", "Finale"],
        "volume_vehicules": ["", "n/d", "-1", "1.0", "2147483648", "100000000", '"7"'],
        "vitesse_moyenne_kmh": [
            '"48,72"',
            "NaN",
            "1e3",
            "3d",
            "-0.01",
            "999999.995",
            "12.345",
            "5.",
        ],
        "vitesse_libre_kmh": ["0", ""],
        "indice_congestion": ["0", "10000", "9999.99995", "1.00005"],
        "niveau_service": ["", "G", "e", "AB"],
        "densite_vehicules_km": ["", "10000000"],
        "flag_incident": ["", "oui", "TRUE", "True"],
        "lon_centre": ["", "9.0,"],
    }

    def make_line(**overrides: str) -> str:
        defaults = {
            "date_heure": _random_timestamp(rng)
            + timedelta(seconds=rng.choice([0, 0, 45])),
            "code_segment": rng.choice(
                [HOT_SEGMENT_CODE, rng.choice(places[:20])["code_segment"]]
            ),
            "condition_meteo": rng.choice(
                ["Ensoleille", "Nuageux", "Pluie legere", "Pluie forte", "Orage"]
            ),
            "volume_vehicules": rng.randrange(50),
        }
        return build.make_measure_line(**defaults | overrides)

    already_loaded = [
        make_line(
            date_heure=str(datetime.strptime(str(fact["id_temps"]), "%Y%m%d%H%M")),
            code_segment=places[fact["id_lieu"] - 1]["code_segment"],
        )
        for fact in facts
        if fact["id_lieu"] == 15
    ]
    lines = (
        [make_line() for _ in range(300)]
        + already_loaded
        + ["", make_line()[:40], make_line() + make_line()]
    )
    lines += [
        make_line(**{name: value})
        for name, values in edge_cases.items()
        for value in values
    ]
    rng.shuffle(lines)
    headers = [
        {"file_name": name, "raw_line": build.HEADER_LINE}
        for name in ("a.csv", "b.csv", "vide.csv")
    ]
    return [
        *headers,
        *(
            {"file_name": rng.choice(["a.csv", "b.csv"]), "raw_line": line}
            for line in lines
        ),
    ]


def _make_reports(rng: random.Random) -> list[dict]:
    def make_report() -> dict:
        start = _random_timestamp(rng) + timedelta(seconds=rng.choice([0, 0, 1]))
        durations = [
            timedelta(minutes=45),
            timedelta(hours=-1),
            timedelta(0),
            timedelta(1),
            timedelta(70),
            timedelta(9000),
        ]
        return {
            "id_evenement": rng.choice([8, 8, 9, 9, 10, 1, 99]),
            "latitude": rng.choices([4.2 + rng.random() / 60, None, -33.0], [10, 1, 1])[
                0
            ],
            "longitude": 9 + rng.random() / 60,
            "starts_at": start,
            "ends_at": rng.choice(
                [None, *(start + duration for duration in durations)]
            ),
        }

    reports = [make_report() for _ in range(80)]
    return [
        *reports,
        *reports[:5],
        {"id_evenement": 8, "starts_at": "1999-01-01", "ends_at": "2024-03-01"},
    ]
