"""Test thresholds, defaults and tie-breaking in the column expressions."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from jamhouse.functions import (
    calendar,
    clock,
    geo,
    labels,
    numeric,
    roads,
    traffic,
    weather,
)
from jamhouse.functions.grid import Grid
from tests.builders import key, make_linestring

NAN = float("nan")


def apply(spark, function, *columns: list) -> list:
    """Evaluate a column function on the input columns and return one value per row."""
    table = pa.table({f"c{i}": column for i, column in enumerate(columns)})
    df = spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )
    return [value for (value,) in df.select(function(*map(col, df.columns))).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            traffic.level_of_service,
            [
                (1.1099, "A"),
                (1.11, "B"),
                (1.43, "C"),
                (2.0, "D"),
                (2.5, "E"),
                (3.9999, "E"),
                (4.0, "F"),
                (None, None),
            ],
        ),
        (
            traffic.congestion_label,
            [
                (0.0, "Fluide"),
                (1.11, "Bon"),
                (1.43, "Chargé"),
                (2.0, "Instable"),
                (2.5, "Saturé"),
                (4.0, "Bloqué"),
            ],
        ),
        (
            traffic.map_severity,
            [(1.199, "Fluide"), (1.2, "Chargé"), (1.5, "Instable"), (2.0, "Saturé")],
        ),
        (traffic.heat_intensity, [(0.5, 0.0), (1.0, 0.0), (2.0, 1.0), (None, None)]),
        (
            lambda index: traffic.mean_speed(lit(20.0), index),
            [(3.0, 6.67), (16.0, 2.0), (None, None)],
        ),
        (
            traffic.free_flow_speed,
            [("Voie rapide", 70), ("Piste", 20), ("Pont", 40), (None, 40)],
        ),
        (
            roads.road_class,
            [
                (["trunk", "service"], "Voie rapide"),
                (["primary_link"], "Rue secondaire"),
                ([], "Rue secondaire"),
            ],
        ),
        (
            roads.lane_count,
            [
                (["3.7"], 3),
                (["4", "2"], 4),
                ([" 3 "], 3),
                (["0.99999999999999999999"], 0),
                (["-1.5"], -1),
                ([".5"], 0),
            ],
        ),
        (
            roads.lane_count,
            [
                (tags, 2)
                for tags in (
                    ["2;3"],
                    ["nan"],
                    ["3d"],
                    ["1e2"],
                    ["."],
                    [""],
                    [None],
                    [],
                    None,
                )
            ],
        ),
        (
            roads.segment_name,
            [
                ([" a ", "b"], " a "),
                ([""], ""),
                ([None], roads.UNNAMED),
                (None, roads.UNNAMED),
            ],
        ),
        (
            labels.without_accents,
            [("Pluie légère", "Pluie legere"), ("E\N{COMBINING ACUTE ACCENT}ç", "Ec")],
        ),
        (
            lambda text: labels.truncate_text(text, 3),
            [("abc", "abc"), ("\N{AUTOMOBILE}bcd", "\N{AUTOMOBILE}bc…")],
        ),
        (
            numeric.plain_text,
            [
                (1.5, "1.5"),
                (1.2345e-5, "0.000012345"),
                (-1e10, "-10000000000.0"),
                (NAN, "NaN"),
            ],
        ),
        (labels.hour_label, [(7, "07h"), (23, "23h")]),
        (
            lambda value: numeric.fill_missing(value, 26.0),
            [(1.0, 1.0), (NAN, 26.0), (None, 26.0)],
        ),
        (
            lambda value: numeric.overflows(value, "decimal(8,4)"),
            [
                (9999.99994, False),
                (9999.99995, True),
                (-1e4, True),
                (NAN, True),
                (math.inf, True),
                (None, False),
            ],
        ),
        (
            weather.traffic_impact,
            [
                ("Nuageux", 1.0),
                ("Pluie legere", 1.2),
                ("Pluie forte", 1.6),
                ("Orage", 2.0),
            ],
        ),
        (
            clock.calendar_key,
            [
                (datetime(2024, 3, 4, 7, 30, 45), 202403040730),
                (datetime(2024, 3, 4, 7, 31), None),
                (datetime(2026, 12, 31, 23, 55), 202612312355),
                (datetime(2027, 1, 1), None),
                (datetime(2021, 12, 31, 23, 55), None),
            ],
        ),
        (
            clock.key_timestamp,
            [(202402290905, datetime(2024, 2, 29, 9, 5)), (202302290905, None)],
        ),
    ],
)
def test_boundary_values(spark, function, cases):
    inputs, expected = map(list, zip(*cases))
    assert apply(spark, function, inputs) == expected


def test_weather_conditions(spark):
    cases = [
        (0.1, 0, "Ensoleille"),
        (0.2, 0, "Pluie legere"),
        (2.5, 3, "Pluie legere"),
        (2.6, 0, "Pluie forte"),
        (10.0, 94, "Pluie forte"),
        (10.1, None, "Orage"),
        (None, 95, "Orage"),
        (0.0, 3, "Nuageux"),
        (0.0, 61, "Ensoleille"),
        (NAN, None, "Ensoleille"),
    ]
    rain, code, expected = map(list, zip(*cases))
    assert apply(spark, weather.weather_condition, rain, code) == expected


def test_calendar_attributes(spark):
    def build_attributes(time_key):
        category = calendar.time_category(
            calendar.is_peak(time_key), calendar.is_weekend(time_key)
        )
        names = "semaine_annee", "jour_semaine", "nom_jour_ferie"
        return struct(
            *(calendar.ATTRIBUTES[name](time_key) for name in names), category
        )

    expected = {
        "2022-01-01 00:00": (52, 5, "Jour de l'An", "Weekend creux"),
        "2024-02-29 09:00": (9, 3, None, "Semaine creuse"),
        "2024-05-20 08:55": (21, 0, "Fete Nationale", "Pointe semaine"),
        "2024-07-07 19:55": (27, 6, None, "Pointe weekend"),
        "2024-12-30 20:00": (1, 0, None, "Semaine creuse"),
    }
    assert apply(spark, build_attributes, list(map(key, expected))) == list(
        expected.values()
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.datetimes(datetime(1971, 1, 1), datetime(2100, 1, 1)),
        min_size=50,
        max_size=100,
    )
)
def test_time_key_and_slot_conversions_are_timezone_independent(strained, timestamps):
    timestamps = [datetime(2024, 3, 31, 2, 32), *timestamps]

    def build_conversions(ts):
        round_trip_ts = clock.slot_timestamp(clock.key_slot(clock.time_key(ts)))
        return struct(round_trip_ts, clock.floor_time(ts, 5), clock.range_start(ts))

    slot_starts = [ts - (ts - datetime.min) % timedelta(minutes=5) for ts in timestamps]
    assert apply(strained, build_conversions, timestamps) == [
        (ts, ts, clock.range_of(ts.date())) for ts in slot_starts
    ]


def test_ranges_start_on_thursdays():
    assert [clock.range_of(date(2024, 3, day)).day for day in (6, 7, 13)] == [29, 7, 7]


def test_round_float_matches_numpy(spark):
    numbers = np.arange(20_000) / 1000
    assert apply(spark, lambda value: numeric.round_float(value, 2), numbers) == list(
        np.round(numbers, 2)
    )


def test_percent_rounds_half_away_from_zero(spark):
    actual = apply(
        spark,
        lambda part, total: numeric.percent(part, total, 2),
        [2, 1, -1, 1],
        [3, 32, 32, 0],
    )
    assert actual == [Decimal("66.67"), Decimal("3.13"), Decimal("-3.13"), None]


def test_expected_volume_and_index_are_exact(spark):
    def build_baseline(time_key):
        demand = traffic.demand(time_key)
        return struct(
            traffic.expected_volume(demand, lit("Voie rapide")),
            traffic.expected_index(demand, lit(210)),
        )

    friday_peak, monday_night = apply(
        spark, build_baseline, [key("2024-03-08 08:00"), key("2024-03-04 03:00")]
    )
    assert friday_peak == (92, pytest.approx(2.785))
    assert monday_night == (2, 1.0)


def test_line_centre_is_length_weighted(spark):
    uneven = make_linestring((9.70, 4.05), (9.71, 4.05), (9.74, 4.05))
    zero_length = make_linestring((9.1, 4.1), (9.1, 4.1))
    actual = apply(spark, geo.line_centre, [uneven, uneven[::-1], zero_length])
    assert np.allclose(
        actual, [(9.72, 4.05), (9.72, 4.05), (9.1, 4.1)], rtol=0, atol=1e-12
    )


def project_to_utm_zone_32(points: np.ndarray) -> np.ndarray:
    """Project (lon, lat) points to metres using Krüger's series for the transverse Mercator projection."""
    n = 1 / (2 * 298.257223563 - 1)
    e = 2 * math.sqrt(n) / (1 + n)
    lon = np.radians(points[:, 0] - 9)
    sin_lat = np.sin(np.radians(points[:, 1]))
    t = np.sinh(np.arctanh(sin_lat) - e * np.arctanh(e * sin_lat))
    z = np.arctan2(t, np.cos(lon)) + 1j * np.arctanh(np.sin(lon) / np.hypot(1, t))
    series = z + (n / 2 - 2 * n**2 / 3) * np.sin(2 * z) + 13 * n**2 / 48 * np.sin(4 * z)
    return 0.9996 * 6378137 / (1 + n) * (1 + n**2 / 4) * series


def test_line_centre_matches_projected_centroid(spark):
    rng = np.random.default_rng(1)
    lines = [
        (9.7, 4.05) + np.cumsum(rng.normal(0, 0.003, (rng.integers(2, 30), 2)), 0)
        for _ in range(200)
    ]
    for line, centre in zip(
        lines, apply(spark, geo.line_centre, [make_linestring(*line) for line in lines])
    ):
        projected = project_to_utm_zone_32(line)
        centroid = np.average(
            (projected[1:] + projected[:-1]) / 2, weights=abs(np.diff(projected))
        )
        assert abs(project_to_utm_zone_32(np.array([centre]))[0] - centroid) < 0.1


@pytest.mark.parametrize(
    "centre", [(4.2, 9.0), (-60.0, 179.99), (89.99, 20.0), (0.0, -180.0)]
)
def test_grid_cells_cover_all_points_within_radius(spark, centre):
    rng = np.random.default_rng(2)
    grid = Grid(2.0)
    circle = [lit(value) for value in (*centre, 3.0)]
    lat = np.minimum(centre[0] + rng.uniform(-0.03, 0.03, 500), 90)
    lon = (
        centre[1]
        + rng.uniform(-0.03, 0.03, 500) / math.cos(math.radians(centre[0]))
        + 180
    ) % 360 - 180
    rows = apply(
        spark,
        lambda *point: struct(
            geo.great_circle_km(*circle[:2], *point), grid.cell(*point)
        ),
        lat,
        lon,
    )
    covering_cells = spark.range(1).select(grid.cells_within(*circle)).first()[0]
    cells_in_radius = {cell for distance, cell in rows if distance <= 3}
    assert cells_in_radius and cells_in_radius <= set(covering_cells)
    assert len(covering_cells) == len(set(covering_cells))
