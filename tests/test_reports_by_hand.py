"""Tests that compare reports and profiles on small inputs with hand-calculated results."""

from tests.builders import HEADER_LINE, make_measure_line, make_weather_body
from tests.by_hand import fact

MORNING = "Pointe matin (6h-9h)"
DAYTIME = "Journee (9h-17h)"
NIGHT = "Nuit (20h-6h)"


def test_subtotals_follow_detail_rows_and_round_half_away_from_zero(run):
    places = [
        {"nom_segment": "b"},
        {"nom_segment": "a", "est_actif": False},
        {"nom_segment": "c"},
    ]
    facts = [
        fact(index=1.0005),
        fact(index=1.0014, place=2),
        fact(index=4, place=3, niveau_service="F"),
        fact(place=9),
    ]
    columns = (
        "rang nom_segment niveau_drill nb_mesures congestion_moyenne heures_saturees"
    )
    assert run("geo_drilldown", columns, places=places, facts=facts) == [
        (1, "c", "Niveau SEGMENT", 1, 4.0, 1),
        (2, None, "Niveau AXE", 3, 2.001, 1),
        (3, "a", "Niveau SEGMENT", 1, 1.001, 0),
        (4, "b", "Niveau SEGMENT", 1, 1.001, 0),
        (5, None, "Niveau QUARTIER", 3, 2.001, 1),
        (6, None, "Niveau ARRONDISSEMENT", 3, 2.001, 1),
        (7, None, "Niveau VILLE", 3, 2.001, 1),
    ]


def test_rain_slice_handles_time_band_and_weekend_boundaries(run):
    events = [
        {"sous_type": "Pluie légère"},
        {},
        {"sous_type": "Orage", "type_evenement": "AUTRE"},
    ]
    facts = [
        *(
            fact("03-08 06:00", vitesse_moyenne_kmh=16.1),
            fact("03-08 08:55"),
            fact("03-08 09:00"),
        ),
        *(
            fact("03-08 23:55"),
            fact("03-09 00:00"),
            fact(id_evenement=2),
            fact(id_evenement=3),
        ),
    ]
    columns = "condition_meteo tranche_horaire est_weekend nb_mesures vitesse_moy_kmh volume_total"
    assert run("rain_slice", columns, events=events, facts=facts) == [
        ("Pluie légère", DAYTIME, False, 1, 16.0, 10),
        ("Pluie légère", NIGHT, False, 1, 16.0, 10),
        ("Pluie légère", NIGHT, True, 1, 16.0, 10),
        ("Pluie légère", MORNING, False, 2, 16.1, 20),
    ]


def test_friday_top_20_breaks_ties_by_name_after_rounding(run):
    places = [
        *(
            {"axe_principal": f"{road:02d}", "est_axe_critique": True}
            for road in range(1, 23)
        ),
        {},
    ]
    facts = [fact("03-08 08:00", 2, place) for place in range(1, 21)]
    facts += [
        fact("03-08 08:00", 2.0004, 21),
        fact("03-08 08:00", 2.0005, 22, flag_incident=True),
    ]
    facts += [fact("03-08 08:00", 9, 23), fact("03-09 00:00", 9, 1)]
    columns = "axe_principal congestion_moyenne nb_incidents"
    assert run(
        "friday_rain_dice",
        columns,
        places=places,
        facts=facts,
        events=[{"sous_type": "Orage"}],
    ) == [
        *((f"{road:02d}", 2.0, 0) for road in range(1, 20)),
        ("22", 2.001, 1),
    ]


def test_cube_labels_every_grouping_set(run):
    facts = [fact(index=1), fact(index=2, id_evenement=2), fact(id_evenement=9)]
    columns = "condition_meteo dimension_active nom_jour jour_semaine heure congestion_moyenne"
    cube = run(
        "day_hour_weather_cube",
        columns,
        facts=facts,
        events=[{}, {"sous_type": "Match"}],
    )
    assert [row[1:] for row in cube[:8]] == [
        ("Jour x Heure", "Lundi", None, 8, 1.5),
        ("Jour x Heure", "Lundi", 0, 8, 1.5),
        ("TOTAL GLOBAL", None, None, None, 1.5),
        ("TOTAL GLOBAL", None, 0, None, 1.5),
        ("Total par HEURE", None, None, 8, 1.5),
        ("Total par HEURE", None, 0, 8, 1.5),
        ("Total par JOUR", "Lundi", None, None, 1.5),
        ("Total par JOUR", "Lundi", 0, None, 1.5),
    ]
    expected_by_event = [("Match", "Jour x Heure x Meteo", 2.0)] * 8 + [
        ("Nuageux", "Jour x Heure x Meteo", 1.0)
    ] * 8
    assert [(*row[:2], row[-1]) for row in cube[8:]] == expected_by_event


def test_map_points_group_by_unrounded_centroid_and_classify_after_rounding(run):
    places = [
        {},
        {"code_segment": "OSM_2_1_0"},
        {"latitude_centre": 4.2000001},
        {"longitude_centre": None},
    ]
    facts = [
        fact(index=1.199),
        fact(index=1.2, place=2),
        fact(index=1.9995, place=3),
        fact(place=4),
    ]
    assert run(
        "map_points",
        "lat congestion_moy nb_mesures niveau_service severite",
        places=places,
        facts=facts,
    ) == [
        (4.2, 1.2, 2, "B", "Chargé"),
        (4.2, 2.0, 1, "D", "Saturé"),
    ]


def test_network_profile_deduplicates_edges_and_uses_first_tag(run):
    edges = [
        {
            "highway": ["trunk", "service"],
            "road_name": ["Pont NORD"],
            "length_m": 100.0,
        },
        {"highway": ["primary"], "length_m": 9999.0},
        {
            "u": 2,
            "v": 1,
            "highway": ["secondary"],
            "road_name": ["Rue A", "Nord"],
            "length_m": 100.0,
        },
        {"edge_key": 1, "highway": ["primary_link"], "length_m": 50.0},
        {"v": 3, "length_m": 0.5},
        {"v": 4, "highway": ["service"], "road_name": ["Sud"], "length_m": 0.0},
    ]
    rules = [{"mot_cle": "nord"}, {"mot_cle": "sud", "est_critique": False}]
    assert run("network_profile", edges=edges, rules=rules) == [(5, 1, 1, 2, 1, 0.2505)]


def test_weather_profile_deduplicates_hours_and_skips_nulls(run):
    hours = [f"2024-03-04T{hour:02d}:00" for hour in range(16)]
    arrays = {
        "rain": [11.0, 3.0] + [0.1] * 14,
        "temperature_2m": [20, 31] + [None] * 14,
        "precipitation": [0.5] * 16,
    }
    assert run(
        "weather_profile",
        documents=[{"body": make_weather_body(hours, **arrays)}] * 2 + [{"body": "{"}],
    ) == [
        ("Ensoleille", 1, 14, 87.5, 16, 25.5, 8.0),
        ("Orage", 2, 1, 6.3, 16, 25.5, 8.0),
        ("Pluie forte", 3, 1, 6.3, 16, 25.5, 8.0),
    ]


def test_traffic_profile_keeps_duplicates_and_null_service_level(run):
    line_with_nulls = make_measure_line(
        niveau_service="",
        code_segment="",
        volume_vehicules="",
        vitesse_moyenne_kmh=19.0,
    )
    raw_lines = [
        HEADER_LINE,
        make_measure_line(),
        make_measure_line(),
        line_with_nulls,
        "cut",
    ]
    assert run("traffic_profile", lines=[{"raw_line": line} for line in raw_lines]) == [
        (None, 1, 33.3, 3, 1, 10.0, 17.0, 1.25),
        ("B", 2, 66.7, 3, 1, 10.0, 17.0, 1.25),
    ]
