"""Test analyses on small inputs against hand-calculated results."""

from tests.builders import make_weather_body
from tests.by_hand import fact


def test_baseline_truncates_volume_and_clamps_index_to_free_flow(run):
    # Demand is 1.15 on Friday at 08:00 and 0.0135 on Sunday at 03:00.
    facts = [
        fact("03-08 08:00", 3, id_evenement=2),
        fact("03-10 03:00", 1),
        fact("03-08 08:00", place=2),
    ]
    tables = {
        "places": [{"type_route": "Avenue principale"}, {}],
        "events": [{}, {"sous_type": "Pluie légère"}],
    }
    assert run("baseline_deviation", facts=facts, **tables) == [
        (1, 2, 2, 1.53125, 20, 57),
        (2, 1, 1.25, 1.85, 10, 23),
    ]


def test_hourly_capacity_threshold_includes_85_percent(run):
    volumes = [
        ("08:00", 80),
        ("08:00", 999),
        ("08:55", 90),
        ("09:00", 85),
        ("10:00", 40),
        ("11:00", -1),
        ("11:00", 99),
    ]
    facts = [fact(f"03-04 {time}", volume_vehicules=volume) for time, volume in volumes]
    assert run(
        "capacity_utilisation", facts=facts, places=[{"capacite_vehicules_h": 1200}]
    ) == [(1, 3, 2, 0.7, 0.85, "03-04 08:00")]


def test_volume_is_weighted_by_vehicle_class(run):
    facts = [
        fact(volume_vehicules=30),
        fact(id_vehicule=2, volume_vehicules=4),
        fact(id_vehicule=9),
    ]
    facts.append(fact(place=2, volume_vehicules=0))
    tables = {
        "vehicles": [{}, {"categorie": "Bus", "coefficient_pce": 2.5}],
        "places": [{}, {"quartier": "Vide"}],
    }
    assert run("vehicle_equivalent_volume", facts=facts, **tables) == [
        ("Vide", "Sans classe", 1, 0, 0.0, None),
        ("Ville", "Bus", 1, 4, 10.0, 25.0),
        ("Ville", "Sans classe", 1, 30, 30.0, 75.0),
    ]


def test_od_matrix_aggregates_trips_using_per_version_durations(run):
    facts = [
        fact("03-09 19:55", 1, id_trajet=1),
        fact("03-09 17:00", 2, place=2, id_trajet=2),
    ]
    facts.append(fact("03-09 20:00", id_trajet=1))
    assert run(
        "origin_destination_matrix",
        facts=[*facts, fact()],
        trips=[{}, {"duree_reference_min": 20}],
    ) == [
        ("Nord", "Sud", False, 1, 1, 10, 1.25, 12.5),
        ("Nord", "Sud", True, 2, 2, 20, 1.5, 25.0),
    ]


def test_percentiles_are_interpolated_with_duplicate_values(run):
    facts = [*(fact(index=index) for index in (1, 1, 2, 4, 0)), fact("03-04 09:00", 3)]
    columns = (
        "est_heure_pointe nb_mesures indice_p50 indice_p80 indice_p95 facteur_marge"
    )
    assert run("travel_time_reliability", columns, facts=facts) == [
        (False, 1, 3.0, 3.0, 3.0, 1.0),
        (True, 4, 1.5, 2.8, 3.7, 1.85),
    ]


def test_anomaly_detection_uses_lower_medians(run):
    # The lower median (6th of 12 values) is 1.2 for the indices and 0.2 for their absolute deviations.
    indices = [1, 1, 1, 1.1, 1.1, 1.2, 1.5, 1.5, 1.5, 1.5, 2.2, 2.2001]
    facts = [
        *(fact(index=index) for index in indices),
        *(fact(index=index, place=2) for index in [1] * 10 + [9]),
    ]
    assert run("congestion_anomalies", facts=facts) == [
        (12, 1, "03-04 08:00", 2.2001, 1.2, 0.2, False)
    ]


def test_rain_lag_correlation_spans_midnight(run):
    body = make_weather_body(
        ["2024-03-04T22:00", "2024-03-04T23:00", "2024-03-05T00:00"],
        rain=[0.0, 2.0, 1.0],
    )
    facts = [
        fact("03-04 23:00", 1),
        fact("03-05 00:00", 2),
        fact("03-05 00:55", 4),
        fact("03-05 01:00", 2),
    ]
    assert run("rain_lag_correlation", facts=facts, documents=[{"body": body}]) == [
        ("Ville", 0, 2, -1.0),
        ("Ville", 1, 3, 1.0),
        ("Ville", 2, 2, -1.0),
        ("Ville", 3, 1, None),
    ]


def test_event_coefficients_are_fitted_against_hourly_dry_baseline(run):
    # Least-squares fit of the storm's excess congestion (2, 1) on the dry baselines (1, 2): (2 + 2) / (1 + 4).
    dry_facts = [
        fact("03-04 08:00", 1.5),
        fact("03-05 08:55", 2.5),
        fact("03-04 09:00", 3),
    ]
    storm_facts = [
        fact("03-06 08:00", 3, id_evenement=2),
        fact("03-06 09:00", 2, id_evenement=3),
    ]
    storm_facts.append(fact("03-09 08:00", id_evenement=2))
    events = [
        {},
        {"sous_type": "Orage", "coefficient_impact": 2},
        {"sous_type": "Orage", "coefficient_impact": 1.5},
    ]
    assert run(
        "fit_event_coefficients", facts=dry_facts + storm_facts, events=events
    ) == [
        ("METEO", "Nuageux", 3, 1.0, 1.0),
        ("METEO", "Orage", 2, 0.8, 1.5),
    ]


def test_jams_span_midnight_and_split_on_gaps(run):
    facts = [
        *(
            fact("03-06 23:50", 2.4999),
            fact("03-06 23:50", 9),
            fact("03-06 23:55", 2.5, flag_incident=True),
        ),
        *(
            fact("03-07 00:00", 3),
            fact("03-07 00:05", 3, longueur_bouchon_km=0.5),
            fact("03-07 00:15", 4),
        ),
    ]
    assert run("jam_life_cycles", facts=facts) == [
        (1, "03-06 23:55", "03-07 00:10", "03-07 00:00", 15, 3.0, 0.5, 22.5, True),
        (1, "03-07 00:15", "03-07 00:20", "03-07 00:15", 5, 4.0, 0.0, 7.5, False),
    ]


def test_queue_spillback_excludes_u_turns(run):
    places = [
        {"code_segment": code} for code in ("OSM_1_2_0", "OSM_2_3_0", "OSM_2_1_0")
    ]
    upstream_indices = {
        "03-04 23:50": 1,
        "03-04 23:55": 2,
        "03-05 00:00": 2.0001,
        "03-05 00:05": 1,
    }
    facts = [fact(ts, index) for ts, index in upstream_indices.items()]
    facts += [fact(ts, 3, place) for ts in upstream_indices for place in (2, 3)]
    assert run("queue_spillback", places=places, facts=facts) == [(1, 2, 2, 1, 0.5)]


def test_imputes_gaps_up_to_one_hour(run):
    facts = [
        fact("03-04 23:55", 1, volume_vehicules=-1),
        fact("03-05 00:05", 2, volume_vehicules=0),
    ]
    facts += [
        fact("03-05 01:10", 1, volume_vehicules=0),
        fact("03-05 02:10", 2.2, volume_vehicules=6),
    ]
    rows = run(
        "impute_missing_slots",
        "ts indice_congestion volume_vehicules flag_donnee_manquante",
        facts=facts,
    )
    assert len(rows) == 16
    assert rows[:5] == [
        ("03-04 23:55", 1.0, -1, False),
        ("03-05 00:00", 1.5, -1, True),
        ("03-05 00:05", 2.0, 0, False),
        ("03-05 01:10", 1.0, 0, False),
        ("03-05 01:15", 1.1, 1, True),
    ]


def test_incident_window_bounds_are_inclusive(run):
    index_by_ts = {"03-04 23:25": 9, "03-04 23:30": 1, "03-04 23:55": 2}
    index_by_ts |= {"03-05 00:30": 3, "03-05 00:35": 1.43, "03-05 02:00": 1}
    facts = [fact("03-05 00:00", 5, place, flag_incident=True) for place in (1, 2)]
    facts += [
        *(fact(ts, index) for ts, index in index_by_ts.items()),
        fact("03-05 02:05", 1, 2),
    ]
    columns = "id_lieu nb_avant indice_avant nb_apres indice_apres retour_min"
    assert run("incident_before_after", columns, facts=facts) == [
        (1, 2, 1.5, 1, 3.0, 120),
        (2, 0, None, 0, None, None),
    ]


def test_rolling_means_average_facts_over_calendar_day_windows(run):
    samples = [
        ("02-01", 1),
        ("02-01", 1),
        ("02-07", 4),
        ("02-08", 2),
        ("02-28", 2),
        ("02-29", 4),
    ]
    facts = [fact(f"{day} 08:00", index) for day, index in samples]
    assert run(
        "rolling_road_trend",
        "jour nb_7j congestion_7j nb_28j congestion_28j",
        facts=facts,
    ) == [
        ("02-01", 2, 1.0, 2, 1.0),
        ("02-07", 3, 2.0, 3, 2.0),
        ("02-08", 2, 3.0, 4, 2.0),
        ("02-28", 1, 2.0, 5, 2.0),
        ("02-29", 2, 3.0, 4, 3.0),
    ]


def test_holiday_takes_precedence_over_weekend(run):
    samples = [
        ("02-11", 1),
        ("02-10", 3),
        ("02-12", 1.5),
        ("02-12", 1.5),
        ("11-04", 3),
        ("10-01", 2),
    ]
    columns = "saison type_jour nb_mesures nb_jours congestion_moyenne rapport_ouvre"
    assert run(
        "holiday_season_effect",
        columns,
        facts=[fact(f"{day} 08:00", index) for day, index in samples],
    ) == [
        ("Grande saison pluies (Jul-Oct)", "ferie", 1, 1, 2.0, None),
        ("Grande saison seche (Nov-Mar)", "ferie", 1, 1, 1.0, 0.5),
        ("Grande saison seche (Nov-Mar)", "ouvre", 3, 2, 2.0, 1.0),
        ("Grande saison seche (Nov-Mar)", "weekend", 1, 1, 3.0, 1.5),
    ]


def test_bottleneck_requires_three_days_and_25_percent_of_working_days(run):
    working_days = [4, 5, 6, 7, 8, 11, 12, 13, 14, 15, 18, 19, 20]
    days_by_place = {1: working_days[:12], 2: working_days, 3: [4, 5, 9]}
    facts = [
        fact(f"03-{day:02d} 08:55", 2.5 if i < 3 else 1.5, place)
        for place, days in days_by_place.items()
        for i, day in enumerate(days)
    ]
    assert run("recurring_bottlenecks", facts=facts) == [(1, 8, 12, 3, 0.25, 1.75)]


def test_incident_takes_precedence_over_other_delay_causes(run):
    events = [{}, {"sous_type": "Orage"}, {"type_evenement": "SPORT"}]
    causes = [
        (1, False, 80),
        (9, False, 80),
        (2, False, 240),
        (2, True, 80),
        (3, False, 320),
        (3, False, -1),
    ]
    facts = [
        fact(
            f"03-04 0{hour}:00",
            id_evenement=event_id,
            flag_incident=has_incident,
            volume_vehicules=volume,
        )
        for hour, (event_id, has_incident, volume) in enumerate(causes)
    ]
    assert run(
        "delay_by_cause",
        "cause heures_perdues pct_du_quartier",
        facts=facts * 2,
        events=events,
    ) == [
        ("evenement", 4.0, 40.0),
        ("incident", 1.0, 10.0),
        ("meteo", 3.0, 30.0),
        ("recurrent", 2.0, 20.0),
    ]


def test_speed_density_curves_report_fit_status_for_every_measured_place(run):
    def make_linear_facts(place: int, slope: float, count: int = 30) -> list[dict]:
        return [
            fact(
                f"03-{day:02d} 08:00",
                place=place,
                densite_vehicules_km=day,
                vitesse_moyenne_kmh=60 + slope * day,
            )
            for day in range(1, count + 1)
        ]

    facts = [
        *make_linear_facts(1, -0.6),
        *make_linear_facts(1, -2),
        *make_linear_facts(2, -0.1),
        *make_linear_facts(3, 1),
        *make_linear_facts(4, -1, 29),
        fact(place=5),
    ]
    assert run("speed_density_curves", facts=facts) == [
        (1, 30, 30.0, 60.0, 100.0, 1500.0, 1.0, "ajustee"),
        (2, 30, 30.0, 60.0, 600.0, 9000.0, 1.0, "extrapolee"),
        (3, 30, 30.0, None, None, None, None, "sans_ralentissement"),
        (4, 29, 29.0, None, None, None, None, "trop_peu_de_mesures"),
        (5, 0, None, None, None, None, None, "trop_peu_de_mesures"),
    ]


def test_service_level_transitions_span_midnight_but_not_gaps(run):
    index_by_ts = {
        "03-06 23:45": 1,
        "03-06 23:50": 1,
        "03-06 23:55": 1.1099,
        "03-07 00:00": 1.11,
        "03-07 00:10": 4,
    }
    assert run(
        "service_level_transitions",
        facts=[fact(ts, index) for ts, index in index_by_ts.items()],
    ) == [
        (False, "A", "A", 2, 0.666667),
        (False, "A", "B", 1, 0.333333),
    ]


def test_event_outside_default_calendar_has_exclusive_end_time(run):
    time_keys = [203003042225, 203003042230, 203003051200, 203003060055, 203003060100]
    tables = {
        "reports": [{"starts_at": "2030-03-04 22:30", "ends_at": "2030-03-06 01:00"}],
        "events": [{"rayon_impact_km": 1}],
        "facts": [
            {"id_temps": key, "indice_congestion": i}
            for i, key in enumerate(time_keys, 1)
        ],
    }
    assert run("event_impact_radius", **tables) == [(1, "Nuageux", 1, 3, 2, 3.0, 3.0)]


def test_itinerary_ties_break_on_segment_count_then_last_differing_segment(run):
    # The paths from 1 to 4 via 2, via 3 and over three segments all have the same travel time.
    # The anchor nodes are those with the longest named segments.
    segments = [
        (1, 5, 250),
        (5, 6, 250),
        (6, 4, 500),
        (1, 2, 500),
        (1, 3, 500),
        (3, 4, 500),
        (2, 4, 500),
    ]
    edges = [
        {"u": u, "v": v, "length_m": float(length_m)} for u, v, length_m in segments
    ]
    edges += [
        {"u": 1, "v": 9, "road_name": ["Nord"]},
        {"u": 4, "v": 9, "road_name": ["Sud"]},
    ]
    tables = {
        "rules": [
            {"mot_cle": name.lower(), "quartier": name} for name in ("Nord", "Sud")
        ],
        "places": [{"code_segment": "OSM_1_3_0"}],
        "facts": [fact(temps_parcours_min=minutes) for minutes in (2, 5, 0)],
    }
    assert run("trip_itineraries", edges=edges, **tables) == [
        ("Nord", "Sud", 1, "OSM_1_3_0", 1.0, 2, 0, 3.5, 1.0),
        ("Nord", "Sud", 2, "OSM_3_4_0", 1.0, 0, 0, 4.5, 2.0),
    ]


def test_nearest_neighbour_search_crosses_antimeridian(run):
    def make_place(lon: float | None, district: str = "Ville", **overrides) -> dict:
        return {
            "latitude_centre": 0,
            "longitude_centre": lon,
            "quartier": district,
            **overrides,
        }

    places = [
        make_place(179.5),
        make_place(10),
        make_place(None),
        make_place(178, "Ouest"),
        make_place(-179.5, "Est"),
    ]
    places += [
        make_place(11, "B"),
        make_place(9, "A"),
        make_place(10, "X", est_actif=False),
    ]
    assert run(
        "assign_districts_by_position",
        "id_lieu id_voisin distance_km quartier",
        places=places,
    ) == [
        (1, 5, 111.194927, "Est"),
        (2, 6, 111.194927, "B"),
        (3, None, None, "Ville"),
    ]
