"""Per-hour copy counts and cross-hour repeats agree with a plain grouping."""

import json
from collections import Counter, defaultdict

import pytest

from quakelake.operators import landing
from tests.test_load_diff_brute_force import arrival_date, floats, frozen


def parsed(lines):
    for line, p0, p1, p2, p3 in lines:
        try:
            v = json.loads(line)
        except ValueError:
            continue
        if isinstance(v, dict):
            props = v.get("properties")
            code = props.get("code") if isinstance(props, dict) else None
            record = (
                v.get("generated"),
                None if props is None else frozen(props),
                v.get("geometry_type"),
                floats(v.get("geometry_coordinates")),
                floats(v.get("bbox")),
            )
            yield record, code, (p0, p1, p2, p3)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_copies_and_cross_hour_repeats(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    lines = [
        tuple(r)
        for r in spark.read.parquet(f"{root}/landing_lines.parquet")
        .select("line", "partition_0", "partition_1", "partition_2", "partition_3")
        .collect()
    ]
    copies = Counter()
    hours = defaultdict(set)
    for record, code, parts in parsed(lines):
        copies[(record[0], code, record[2], *parts)] += 1
        day = arrival_date(*parts[:3])
        if day is not None:
            hours[(record, code, day)].add(parts[3])
    got = Counter()
    for r in landing.distinct_rows(spark, root).collect():
        got[(r.generated, r.event_code, r.geometry_type, r.partition_0, r.partition_1, r.partition_2, r.partition_3)] += r.copies
    assert got == copies
    want = Counter((rec[0], code, day, len(hs)) for (rec, code, day), hs in hours.items() if len(hs) > 1)
    got = Counter((r.generated, r.event_code, r.ingest_date, r.hours) for r in landing.cross_hour_duplicates(spark, root).collect())
    assert got == want
