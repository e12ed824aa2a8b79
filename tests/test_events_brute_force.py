"""Events rebuilt from landed lines and the warehouse, against plain Python."""

import json
import math
import random

from quakelake.operators import events

TABLE = "generated bigint, properties string, geometry_coordinates array<double>"


def apart_km(a, b):
    lon1, lat1, lon2, lat2 = map(math.radians, (*a, *b))
    cosine = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(lat2) * math.cos(lon1 - lon2)
    return 6371 * math.acos(max(-1, min(1, cosine)))


def test_aftershocks_match_a_search_of_all_pairs(spark):
    rng = random.Random(5)
    # Made-up swarms: at the poles, across the date line and in between.
    centres = [(0, 89.9), (120, -89.5), (179.9, 10), (-180, 10.2), (20, 45), (20.5, 60)]
    rows = []
    for k in range(500):
        lon, lat = rng.choice(centres)
        lon = (lon + rng.gauss(0, 0.5) / max(0.01, math.cos(math.radians(lat))) + 180) % 360 - 180
        lat = max(-90.0, min(90.0, lat + rng.gauss(0, 0.3)))
        rows.append(("x", f"e{k}", rng.choice([-1.0, 0.5, 2.0, 3.3, 5.1, 6.4, 6.8, 8.0, 10.5]), rng.randrange(10**11) / 1.0, lon, lat))
    found = events.link_aftershocks(spark.createDataFrame(rows, "net string, code string, mag double, time double, lon double, lat double"))
    got = {r["code"]: r["main_code"] for r in found.collect()}
    expected = {}
    for _, code, mag, time, lon, lat in rows:
        best = None
        for _, other, size, start, x, y in rows:
            days = 10 ** (0.5409 * size - 0.547 if size < 6.5 else 0.032 * size + 2.7389)
            if size > mag and 0 < time - start <= days * 86_400_000 and apart_km((lon, lat), (x, y)) <= 10 ** (0.1238 * size + 0.983):
                best = min(best or (math.inf,), (-size, start, "x", other))
        expected[code] = best and best[3]
    assert got == expected
    assert sum(v is not None for v in expected.values()) > 50


def test_events_are_typed_from_their_latest_rows(spark):
    def row(generated, coordinates=(1.0, 2.0), **props):
        return generated, json.dumps({"net": "a", "code": "1", **props}), list(coordinates)

    rows = [
        row(9, updated=1, mag=9),
        row(5, updated=" 2 ", mag="3.5 ", magType="ML ", felt="None", time=1500.9, status=""),
        row(5, updated=2, mag=3, magType="None", alert="Green", time="x"),
        row(4, updated=2, mag=8, felt=4),
        (1, json.dumps({"net": "a", "code": 1}), None),
        (1, None, None),
        (1, "{", None),
    ]
    (got,) = events.typed_events(spark.createDataFrame(rows, TABLE)).collect()
    assert got["event_time"].timestamp() == 1.5
    assert (got["mag"], got["felt"], got["mag_type"], got["status"], got["alert"]) == (3.5, None, "ml", None, "green")
    assert (got["longitude"], got["latitude"], got["depth"]) == (1, 2, None)


def test_versions_follow_each_other(spark):
    def line(generated, **props):
        return json.dumps({"generated": generated, "properties": {"net": "a", "code": "1", **props}})

    texts = [
        line(1, updated=10, mag=1, status="automatic"),
        line(2, updated=10.7, mag="2", status="reviewed"),
        line(None, updated=10, mag=5),
        line(1, updated=30, mag=3),
        line(1, updated="40", mag=4),
        "{}",
        "cut {",
    ]
    lines = spark.createDataFrame([(t, k) for k, t in enumerate(texts)], "line string, line_no int")
    lines = lines.selectExpr("*", "timestamp_seconds(line_no) arrival_ts", "'f' file_path")
    got = events.event_versions(lines.union(lines)).orderBy("version").collect()
    assert [tuple(r) for r in got] == [
        ("a", "1", 1, 10, 30, None, "reviewed"),
        ("a", "1", 2, 30, None, 3.0, None),
    ]
