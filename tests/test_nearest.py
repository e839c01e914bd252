"""Nearest places against comparing every pair, also across the date line and at the poles."""

from __future__ import annotations

import math
import random

from aerocast.operators.nearest import in_touching_cubes, nearest_places, places_within
from aerocast.plans.feed_health import neighbour_check, neighbour_check_within


def away(a, b):
    (p, q), (r, s) = (tuple(map(math.radians, x)) for x in (a, b))
    half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1.0, half)))


def test_nearest_of_all_places(spark):
    rng = random.Random(3)
    places = {(round(rng.uniform(49, 55), 4), round(rng.uniform(14, 24), 4)) for _ in range(60)}
    places |= {(0.0, 179.999), (10.0, -179.5), (89.9, 10.0), (-90.0, 0.0), (52.0, 21.0), (52.0, 21.2)}
    points = [(lat + rng.uniform(-0.3, 0.3), lon + rng.uniform(-0.3, 0.3)) for lat, lon in list(places)[:40] if 40 < lat < 60]
    points += [(0.0, -179.999), (10.0, 179.9), (89.95, -170.0), (-45.0, 60.0), (52.0, 21.1), (52.0, 21.0), (52.0, 21.0)]
    got = nearest_places(spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id int, lat double, lon double"),
                         spark.createDataFrame(sorted(places), "coord_lat double, coord_lon double")).collect()
    assert len(got) == len(points)
    for r in got:
        want = min(places, key=lambda p: (round(away(points[r.id], p), 6), p))
        assert (r.coord_lat, r.coord_lon) == want and abs(r.distance_m - away(points[r.id], want)) < 1e-3
    none = spark.createDataFrame([], "coord_lat double, coord_lon double")
    assert nearest_places(spark.createDataFrame([(1, 2.0, 3.0)], "id int, lat double, lon double"), none).count() == 0


def test_places_within_a_distance(spark):
    rng = random.Random(6)
    places = [(rng.uniform(49, 55), rng.uniform(14, 24)) for _ in range(80)]
    places += [(10.0, 179.9), (10.0, -179.8), (89.9, 10.0), (89.9, -170.0), (52.0, 21.0), (52.0, 21.0)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "id int, lat double, lon double")
    for radius in (0, 100_000, 30_000_000):
        got = sorted(map(tuple, places_within(table, radius).collect()))
        assert got == [(i, j) for i, a in enumerate(places) for j, b in enumerate(places) if i != j and away(a, b) <= radius]


def test_a_faulty_sensor_stands_out(spark):
    # Made-up readings: sensor 3 shows 50 more than the other two; sensor 4 is silent, 5 has no neighbour.
    sensors = spark.createDataFrame([(i, "O3", i) for i in range(1, 6)], "sensor_id bigint, pollutant string, station_id bigint")
    near = spark.createDataFrame([(a, b) for a in range(1, 5) for b in range(1, 5) if a != b], "id bigint, near_id bigint")
    rows = [(s, f"2024-03-01 {h:02}:00:00", h + s + 50.0 * (s == 3)) for s in (1, 2, 3, 5) for h in range(9)]
    rows += [(1, "2024-03-01 00:00:00", 99.0), (1, "2024-03-02 00:00:00", None), (2, "2024-03-02 00:00:00", 1.0), (3, "bad", 1.0)]
    archive = spark.createDataFrame(rows, "sensor_id bigint, measurement_date string, measurement_value double")
    got = {r[0]: tuple(r)[2:] for r in neighbour_check(sensors, near, archive).collect()}
    assert got == {1: (3, 9, -26.5, 9), 2: (3, 9, -25.0, 0), 3: (3, 9, 51.5, 9), 4: (3, 0, None, 0), 5: (0, 0, None, 0)}


def test_sensors_are_compared_with_all_within_a_distance(spark):
    # Made-up readings, some missing, some at odd minutes.
    rng = random.Random(8)
    places = [(i, rng.uniform(50, 53), rng.uniform(17, 21)) for i in range(25)] + [(25, 52.0, 21.0), (26, 52.0, 21.0)]
    stations = spark.createDataFrame(places, "station_id bigint, lat double, lon double")
    sensors = spark.createDataFrame([(100 + i, rng.choice(["O3", "NO2"]), i % 27) for i in range(40)],
                                    "sensor_id bigint, pollutant string, station_id bigint")
    rows = [(100 + i, f"2024-03-{day} {h:02}:{m}:00", rng.choice([None, math.nan, *[float(rng.randrange(30))] * 6]))
            for i in range(38) for day in (30, 31) for h in range(24) for m in ("00", "00", "30") if rng.random() < 0.6]
    archive = spark.createDataFrame(rows, "sensor_id bigint, measurement_date string, measurement_value double")
    for radius in (0, 100_000):
        near = places_within(stations.withColumnRenamed("station_id", "id"), radius)
        want = sorted(map(tuple, neighbour_check(sensors, near, archive).collect()))
        got = neighbour_check_within(sensors.join(stations, "station_id"), archive, radius)
        assert sorted(map(tuple, got.collect())) == want and any(r[3] for r in want)


def test_a_value_is_not_sent_to_every_neighbour(spark):
    rng = random.Random(9)
    places = spark.createDataFrame([(i, rng.uniform(51, 53), rng.uniform(17, 21)) for i in range(400)], "id int, lat double, lon double")
    assert places_within(places, 100_000).count() > 27 * 400 > in_touching_cubes(places, 100_000).count()
