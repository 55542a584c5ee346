"""From landed inputs to hand-off files. The broken documents and lines are made up for the tests."""

import csv
from datetime import datetime
from pathlib import Path

from jamhouse.plans.ingest import measure_files, measures, roads, weather
from jamhouse.plans.load.places import as_places
from jamhouse.sources import schemas
from tests import builders
from tests.builders import make_measure_line, make_weather_body
from tests.support import assert_same_rows, values

SEVEN = "2024-03-04T07:00"
EIGHT = "2024-03-04T08:00"


def read_csv_records(table) -> list[dict]:
    """Read a table's CSV files without Spark, as an external consumer would."""
    records = []
    for folder in table.version().folders:
        for path in Path(table.path, folder).glob("*.csv"):
            with path.open(encoding="utf-8", newline="") as file:
                records += csv.DictReader(file)
    return records


def test_publishes_segment_and_critical_segment_files(spark, warehouse):
    name = 'Pont "Nord", à l\'est\\'
    edges = builders.edges(
        spark,
        {"road_name": [name], "lanes": ["3.7"]},
        {"road_name": ["Doublon"]},
        {"u": 2, "v": 1},
    )
    roads.publish_segments(
        warehouse, edges, builders.rules(spark), datetime(2025, 1, 15)
    )
    first, second = sorted(
        read_csv_records(warehouse.hand_off(roads.SEGMENTS)),
        key=lambda record: record["code_segment"],
    )
    assert list(first) == schemas.SEGMENT_FILE.names
    assert (first["nom_segment"], first["capacite_vehicules_h"]) == (name, "2400")
    assert (second["code_segment"], second["date_extraction"]) == (
        "OSM_2_1_0",
        "2025-01-15T00:00:00",
    )

    critical_table = warehouse.hand_off(roads.CRITICAL_SEGMENTS)
    assert not critical_table.exists()
    roads.publish_segments(warehouse, edges, builders.rules(spark, {"mot_cle": "nord"}))
    assert values(critical_table.read(), "nom_segment") == [name]
    roads.publish_segments(warehouse, edges, builders.rules(spark))
    assert critical_table.read().isEmpty()


def test_keywords_match_literally_in_rule_order_with_large_rule_set(strained):
    rules = builders.rules(
        strained,
        {"mot_cle": "nord", "quartier": "Nord", "arrondissement": "1er"},
        {"mot_cle": "sud", "quartier": "Sud", "est_critique": False},
        {"mot_cle": "été"},
        {"mot_cle": "a.c", "quartier": "Ouest", "arrondissement": "3e"},
        *(
            {
                "mot_cle": f"lot {number}.",
                "quartier": f"Lot {number}",
                "est_critique": False,
            }
            for number in range(2_000)
        ),
    )
    expected = {
        "Axe Sud-NORD": ("Nord", "1er", True),
        "Rue Sudre": ("Sud", None, False),
        "Allée de l'ÉTÉ": ("Ville", "Ville 5e", True),
        "Allee de l'ete": ("Ville", "Ville 5e", False),
        "abc": ("Ville", "Ville 5e", False),
        "Du lot 1999. au lot 1500.": ("Lot 1500", None, False),
        "": ("Ville", "Ville 5e", False),
    }
    edges = builders.edges(
        strained,
        *({"v": node, "road_name": [name]} for node, name in enumerate(expected)),
    )
    places = as_places(roads.build_segments(edges), rules).collect()
    assert {
        row.nom_segment: (row.quartier, row.arrondissement, row.est_axe_critique)
        for row in places
    } == expected


def test_malformed_weather_documents_are_quarantined_in_full(spark, warehouse):
    valid_body = make_weather_body([SEVEN])
    reason_by_body = {
        valid_body: None,
        None: "empty",
        " ": "empty",
        "<html>": "unreadable",
        valid_body[:-1]: "unreadable",
        valid_body + " fin": "unreadable",
        valid_body + "]}": "unreadable",
        valid_body + "]} <html>502</html>": "unreadable",
        valid_body + '],"x":[1': "unreadable",
        f'{valid_body}],"bodies":[{{}},{valid_body}': "unreadable",
        f"{valid_body},{valid_body}": "unreadable",
        valid_body.replace('"', "'"): "unreadable",
        make_weather_body([SEVEN], rain=["1.0"]): "unreadable",
        make_weather_body([SEVEN], rain=[float("nan")]): "unreadable",
        make_weather_body([SEVEN], weathercode=[1.5]): "unreadable",
        '{"error": true}': "missing_array",
        make_weather_body([SEVEN], rain=None): "missing_array",
        make_weather_body([SEVEN, EIGHT], rain=[0.0]): "unequal_arrays",
        make_weather_body([7]): "time_not_text",
    }
    weather.publish_weather(
        warehouse,
        builders.documents(spark, *({"body": body} for body in reason_by_body)),
    )
    expected = [
        (doc_id, reason)
        for doc_id, reason in enumerate(reason_by_body.values(), 1)
        if reason
    ]
    assert (
        values(warehouse.quarantine(weather.WEATHER).read(), "doc_id", "reason")
        == expected
    )
    (record,) = read_csv_records(warehouse.hand_off(weather.WEATHER))
    assert record["date_heure"] == "2024-03-04 07:00:00"


def test_readings_join_latest_weather_for_same_hour(spark):
    documents = builders.documents(
        spark,
        {
            "body": make_weather_body(
                [SEVEN, SEVEN], rain=[20.0, 3.0], temperature_2m=[30.0, None]
            ),
            "fetched_at": "2024-04-01",
        },
        {"body": make_weather_body([SEVEN])},
    )
    readings = builders.readings(
        spark, {"date_heure": "2024-03-04 07:55"}, {"date_heure": "2024-03-04 08:00"}
    )
    enriched_df = weather.with_weather(
        readings, weather.build_hourly_weather(documents)
    )
    assert values(
        enriched_df,
        "reading_id",
        "meteo_trouvee",
        "condition_meteo",
        "pluie_mm",
        "temperature_c",
    ) == [
        (1, True, "Pluie forte", 3.0, 26.0),
        (2, False, "Nuageux", 0.0, 26.0),
    ]


def test_measures_match_formulas_and_round_trip_through_measure_files(spark, warehouse):
    edges = builders.edges(
        spark,
        {"highway": ["primary"], "length_m": 1500.0},
        {"v": 3, "highway": ["service"], "length_m": 50.0},
    )
    readings = builders.readings(
        spark,
        *[
            {
                "reading_id": 1,
                "indice_congestion": 2.5,
                "volume_vehicules": 40,
                "flag_incident": True,
            }
        ]
        * 2,
        {
            "code_segment": "OSM_1_3_0",
            "indice_congestion": 16.0,
            "volume_vehicules": 3,
            "flag_incident": None,
        },
        {"indice_congestion": float("nan")},
        {"code_segment": "inconnu"},
    )
    weather_df = weather.build_hourly_weather(
        builders.documents(spark, {"body": make_weather_body([EIGHT], rain=[0.0001])})
    )
    counts = measures.publish_measures(
        warehouse, readings, roads.build_segments(edges), weather_df
    )
    assert (counts.kept, counts.read, counts.refused) == (
        2,
        4,
        {"invalid": 1, "segment": 1},
    )
    assert values(warehouse.quarantine(measures.READINGS).read(), "reading_id") == [
        4,
        5,
    ]

    measures_table = warehouse.hand_off(measures.MEASURES)
    assert values(measures_table.read(), *schemas.MEASURE_FILE.names[7:18]) == [
        (3, 2.0, 20.0, 16.0, "F", 30.0, 1.5, 0.15, 1.35, 0.35, False),
        (40, 20.0, 50.0, 2.5, "E", 26.667, 4.5, 1.8, 2.7, 0.375, True),
    ]
    lines = measure_files.read_numbered_lines(
        spark, f"{measures_table.path}/{measures_table.version().folders[0]}"
    )
    assert_same_rows(
        measure_files.get_well_formed_measures(lines).drop("line_id"),
        measures_table.read(),
    )


def test_lines_are_parsed_strictly(spark):
    names = {
        '"Rue ""A"", B"': 'Rue "A", B',
        '"a\\"': "a\\",
        " a ": " a ",
        '""': None,
        '"a\nb"': "a\nb",
    }
    names['"' + 'x""' * 50_000 + '"'] = 'x"' * 50_000
    malformed = [
        "",
        make_measure_line()[:30],
        make_measure_line() + ",",
        make_measure_line() + "\n",
        make_measure_line(nom_segment='"a'),
    ]
    malformed += [
        make_measure_line(date_heure=text)
        for text in ("2024-02-30 08:00:00", "2024-03-04 24:00:00", "2024-03-04")
    ]
    malformed += [
        make_measure_line(pluie_mm=text)
        for text in ("NaN", "1e3", "3d", " 1.0", '"1,5"')
    ]
    malformed += [
        make_measure_line(volume_vehicules=2**31),
        make_measure_line(flag_incident="true"),
    ]
    raw_lines = [
        *(make_measure_line(nom_segment=text) for text in names),
        builders.HEADER_LINE,
        *malformed,
    ]
    lines = builders.lines(spark, *({"raw_line": text} for text in raw_lines))
    parsed_df = measure_files.parse_lines(lines).orderBy("line_id")
    assert [row.reason for row in parsed_df.collect()] == [None] * len(names) + [
        "header"
    ] + ["malformed"] * len(malformed)
    assert [row.nom_segment for row in parsed_df.take(len(names))] == list(
        names.values()
    )


def test_lines_of_split_files_are_numbered_in_file_order(spark, tmp_path):
    raw_lines = [f"ligne {number}" for number in range(600)]
    (tmp_path / "b.csv").write_text("\r\n".join(raw_lines[100:]))
    (tmp_path / "a.csv").write_text("\n".join(raw_lines[:100]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines = measure_files.read_numbered_lines(session, str(tmp_path))
    assert values(lines, "line_id", "raw_line") == list(enumerate(raw_lines, 1))
