"""Aftershock sequences and magnitude frequencies, against plain Python."""

import math
import random
from collections import Counter, defaultdict

import pytest

from quakelake.operators import events, sequences
from quakelake.session import scratch_dir

EVENTS = "net string, code string, mag double, time double, lon double, lat double"


def swarm():
    """Made-up earthquakes close together, so that chains of mainshocks form."""
    rng = random.Random(11)
    sizes = [k / 2 for k in range(-2, 18)]
    rows = [("x", f"e{k}", rng.choice(sizes), rng.randrange(10**11) / 1.0, rng.gauss(20, 0.3), rng.gauss(40, 0.3)) for k in range(600)]
    # Each of these is within reach of the one before alone.
    days = {8.0: 0, 7.0: 900, 6.0: 1700, 5.0: 2150, 4.0: 2280, 3.9: 2281}
    return rows + [("x", f"chain{mag}", mag, day * 86_400_000.0, -70.0, -30.0) for mag, day in days.items()]


def test_sequences_follow_every_chain_to_its_root(spark):
    rows = swarm()
    table = spark.createDataFrame(rows, EVENTS)
    main_of = {r["code"]: r["main_code"] for r in events.link_aftershocks(table).collect()}
    event = {r[1]: r for r in rows}
    expected = defaultdict(list)
    for code in event:
        top, steps = code, 0
        while main_of[top]:
            top, steps = main_of[top], steps + 1
        if steps:
            expected[top].append((steps, event[code][2], event[code][3]))
    found = sequences.aftershock_families(events.with_mainshocks(table), scratch_dir(spark, "test")).collect()
    assert {r["code"] for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        shocks = expected[r["code"]]
        assert r["mag"] == event[r["code"]][2]
        assert (r["aftershocks"], r["generations"], r["largest_mag"]) == (len(shocks), max(s[0] for s in shocks), max(s[1] for s in shocks))
        assert r["duration_days"] == pytest.approx((max(s[2] for s in shocks) - event[r["code"]][3]) / 86_400_000)
    assert max(r["generations"] for r in found) == 4


def test_no_sequences_without_aftershocks(spark):
    alone = events.with_mainshocks(spark.createDataFrame(swarm()[:1], EVENTS))
    assert sequences.aftershock_families(alone, scratch_dir(spark, "test")).count() == 0


def test_magnitude_frequency(spark):
    rng = random.Random(12)
    # Hundredths of a magnitude, so that halves are exact in plain Python.
    made = [(rng.randrange(-50, 700), rng.uniform(-12, 12), rng.uniform(80, 90)) for _ in range(900)]
    made += [(125, 180.0, 90.0), (125, -180.0, 85.0), (130, -177.0, 89.0), (-25, 5.0, -90.0), (-30, 5.0, -90.0)]
    cells = defaultdict(Counter)
    for mag, lon, lat in made:
        tenths = int(math.copysign((abs(mag) + 5) // 10, mag))
        edge = (-180 if lon == 180 else math.floor(lon / 5) * 5, min(85, math.floor(lat / 5) * 5))
        cells[edge][tenths] += 1
    table = spark.createDataFrame([(m / 100, x, y) for m, x, y in made], "mag double, lon double, lat double")
    found = {(r["cell_lon"], r["cell_lat"]): tuple(r)[2:] for r in sequences.frequency_by_cell(table).collect()}
    assert set(found) == set(cells) and (-180, 85) in cells and (5, -90) in cells
    for edge, counts in cells.items():
        mc = max(counts, key=lambda m: (counts[m], m))
        n = sum(c for m, c in counts.items() if m >= mc)
        mean = sum(m * c for m, c in counts.items() if m >= mc) / n / 10
        b = math.log10(math.e) / (mean - mc / 10 + 0.05)
        expected = (sum(counts.values()), mc / 10, n, math.log10(n) + b * mc / 10, b, b / math.sqrt(n))
        assert found[edge] == pytest.approx(expected)
