"""Test audits, lookups and repairs on small inputs against hand-calculated results."""

from tests.builders import make_weather_body
from tests.by_hand import fact


def version(code: str, number: int, start: str, end: str | None, **overrides) -> dict:
    """Build an SCD Type 2 place record. ``start`` and ``end`` are MM-DD dates in 2024."""
    validity = {
        "date_debut_validite": f"2024-{start}",
        "date_fin_validite": end and f"2024-{end}",
    }
    return {
        "code_segment": code,
        "version": number,
        "est_actif": end is None,
        **validity,
        **overrides,
    }


def test_place_history_check_reports_each_violation_type(run):
    places = [
        *(version("sound", 1, "01-01", "02-01"), version("sound", 2, "02-01", None)),
        *(
            version("a", 1, "01-01", "02-01"),
            version("a", 3, "02-02", "03-01"),
            version("a", 4, "02-29", None),
        ),
        *(version("b", 1, "01-01", None), version("b", 2, "01-01", None)),
        version("c", 2, "01-01", "01-01", est_actif=True),
    ]
    assert run("check_place_history", "id_lieu problem", places=places) == [
        *(
            (4, "gap"),
            (4, "version"),
            (5, "overlap"),
            (6, "several_active"),
            (7, "overlap"),
        ),
        *((8, "backwards"), (8, "flag"), (8, "version")),
    ]


def test_unique_key_check_is_case_sensitive_and_ignores_inactive_places(run):
    places = [
        {},
        {"est_actif": False},
        {"code_segment": "x"},
        {"code_segment": "x"},
        {"code_segment": "X"},
    ]
    tables = {
        "facts": [fact()] * 3 + [fact(place=2)],
        "events": [{}, {}],
        "sensors": [{"code_capteur": None}] * 2,
    }
    assert run("check_unique_keys", places=places, **tables) == [
        ("dim_evenement", "type_evenement,sous_type", "METEO|Nuageux", 2),
        ("dim_lieu", "code_segment", "x", 2),
        ("fait_trafic", "id_temps,id_lieu", "202403040800|1", 3),
    ]


def test_fact_rules_at_boundary_values(run):
    facts = [
        fact(
            index=1.11,
            volume_vehicules=0,
            vitesse_moyenne_kmh=0,
            delai_supplementaire_min=0.76,
        ),
        fact(index=1.43, delai_supplementaire_min=0.77),
        fact(index=0, niveau_service="a", vitesse_libre_kmh=0),
        fact(
            volume_vehicules=-1,
            vitesse_moyenne_kmh=-1,
            temps_parcours_min=2,
            delai_supplementaire_min=-0.01,
        ),
    ]
    assert run("check_fact_rules", "id_fait rule_name", facts=facts) == [
        *((2, "delai_incoherent"), (2, "niveau_incoherent")),
        *((3, "indice"), (3, "niveau"), (3, "vitesse_libre")),
        *((4, "delai"), (4, "vitesse"), (4, "volume")),
    ]


def test_type_bounds_are_checked_after_rounding(run):
    edges = [
        {
            "road_name": ["\N{AUTOMOBILE}" * 150],
            "lanes": ["32767"],
            "length_m": 99_999_999.4,
        },
        {
            "v": 3,
            "road_name": ["x" * 151],
            "lanes": ["32768"],
            "length_m": 99_999_999.6,
        },
    ]
    readings = [
        {"indice_congestion": index} for index in (9999.99994, None, 9999.99996)
    ]
    readings += [
        {"reading_id": 4, "indice_congestion": float("nan"), "code_segment": " " * 51}
    ] * 2
    assert run(
        "check_type_bounds", "row_key column_name", edges=edges, readings=readings
    ) == [
        *(
            ("3", "indice_congestion"),
            ("4", "code_segment"),
            ("4", "indice_congestion"),
        ),
        *(
            ("OSM_1_3_0", "axe_principal"),
            ("OSM_1_3_0", "longueur_km"),
            ("OSM_1_3_0", "nombre_voies"),
        ),
    ]


def test_reading_is_late_only_when_delay_exceeds_one_hour(run):
    readings = [
        *[{"reading_id": 1, "received_at": "2024-03-04 09:00"}] * 2,
        {"received_at": "2024-03-04 09:00:01", "indice_congestion": 10000.0},
        {"received_at": "2024-03-04 07:59:59"},
        {"received_at": "2024-03-04 23:59:59", "date_heure": None},
        {"received_at": "2024-03-05 00:00", "code_capteur": None},
    ]
    assert run("sensor_feed_quality", readings=readings) == [
        (None, "03-05", 1, 1, 1, 1, 0, 100.0, None),
        ("SIM_PYTHON", "03-04", 5, 4, 2, 1, 1, 50.0, 80),
    ]


def test_coverage_gaps_are_clipped_at_month_boundaries(run):
    places = [
        {"est_axe_critique": True},
        {"est_axe_critique": True, "est_actif": False},
    ]
    facts = [
        *map(fact, ["01-31 23:55", "02-01 00:00", "02-01 00:00", "02-20 00:00"]),
        fact("03-01 00:00", place=2),
    ]
    assert run(
        "slot_coverage",
        "id_lieu mois nb_attendus nb_observes plus_long_trou",
        places=places,
        facts=facts,
    ) == [
        (1, 1, 8928, 1, 8927),
        (1, 2, 8352, 2, 5471),
        (1, 3, 8928, 0, 8928),
    ]


def test_sensor_bias_compares_sensors_within_same_hour(run):
    facts = [
        *(
            fact("03-04 08:00", 2),
            fact("03-04 08:55", 4),
            fact("03-04 08:30", 1, id_capteur=2),
        ),
        *(
            fact("03-04 09:00", 1),
            fact("03-04 09:05", 2, id_capteur=2),
            fact("03-04 10:00", 9),
        ),
    ]
    assert run("sensor_bias", facts=facts) == [
        (1, 2, 0.5, 1.5, "SIM_PYTHON"),
        (2, 2, -0.5, 1.5, None),
    ]


def test_weather_gaps_span_midnight(run):
    hours = [
        "2024-03-04T21:00",
        "2024-03-04T22:00",
        "2024-03-05T02:00",
        "2024-03-05T04:00",
    ]
    assert run("weather_gaps", documents=[{"body": make_weather_body(hours)}]) == [
        ("03-04 23:00", "03-05 02:00", 3),
        ("03-05 03:00", "03-05 04:00", 1),
    ]


def test_as_of_lookup_includes_start_date_and_excludes_end_date(run):
    places = [
        version("a", 2, "02-10", "03-01"),
        version("a", 1, "02-01", "02-20"),
        version("a", 3, "04-01", None),
    ]
    timestamps = [
        "01-31 23:59",
        "02-01 00:00",
        "02-19 23:59",
        "02-20 00:00",
        "03-01 00:00",
        "12-31 00:00",
    ]
    readings = [{"code_segment": "a", "date_heure": f"2024-{ts}"} for ts in timestamps]
    readings += [{"reading_id": 7, "code_segment": "a", "date_heure": None}] * 2
    assert run(
        "place_as_of_lookup",
        "reading_id nb_candidats id_lieu",
        places=places,
        readings=readings,
    ) == [
        (1, 0, None),
        (2, 1, 2),
        (3, 2, 2),
        (4, 1, 1),
        (5, 0, None),
        (6, 1, 3),
        (7, 0, None),
    ]


def test_history_repair_does_not_treat_reverted_change_as_duplicate(run):
    places = [
        *(version("a", 1, "01-01", None), version("a", 1, "01-01", None)),
        version("a", 7, "02-01", None, nombre_voies=3),
        *(version("a", 1, "03-01", None), version("a", 1, "04-01", "05-01")),
    ]
    assert run(
        "repair_place_history",
        places=places,
        facts=[fact(place=place) for place in (1, 2, 2, 5, 99)],
    ) == [
        (1, "a", 1, "01-01", "02-01", False, 1, 3, 2),
        (3, "a", 2, "02-01", "03-01", False, 0, 0, 0),
        (4, "a", 3, "03-01", "05-01", False, 1, 1, 1),
    ]


def test_weather_restatement_requires_known_old_and_new_conditions(run):
    events = [
        {},
        {"sous_type": "Pluie légère"},
        {"sous_type": "Pluie legere"},
        {"type_evenement": "AUTRE"},
    ]
    documents = [
        {
            "body": make_weather_body(
                ["2024-03-04T08:00", "2024-03-04T10:00"], rain=[1.0, 50.0]
            )
        }
    ]
    facts = [
        fact("03-04 08:55"),
        fact("03-04 09:00"),
        fact("03-04 10:00"),
        fact(id_evenement=2),
        fact(id_evenement=4),
    ]
    assert run(
        "restate_fact_weather", events=events, documents=documents, facts=facts
    ) == [(1, 202403040855, 1, 1, 3, "Nuageux", "Pluie legere")]
