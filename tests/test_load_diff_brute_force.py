"""The load diff agrees with a plain multiset computation over the raw rows."""

import json
import re
from collections import Counter

import pytest

from quakelake.plans import warehouse


def frozen(value):
    if isinstance(value, dict):
        return tuple(sorted((k, frozen(v)) for k, v in value.items()))
    if isinstance(value, list):
        return tuple(frozen(v) for v in value)
    return value


def arrival_date(p0, p1, p2):
    if p0 is None or p1 is None or p2 is None:
        return None
    joined = p0 + p1 + p2
    return int(joined) if re.fullmatch(r"[0-9]{8}", joined) else None


def floats(xs):
    return None if xs is None else tuple(float(x) for x in xs)


def new_rows(lines):
    kept = set()
    for line, p0, p1, p2, p3 in lines:
        try:
            v = json.loads(line)
        except ValueError:
            continue
        if not isinstance(v, dict):
            continue
        props = v.get("properties")
        record = (
            v.get("generated"),
            None if props is None else frozen(props),
            v.get("geometry_type"),
            floats(v.get("geometry_coordinates")),
            floats(v.get("bbox")),
        )
        kept.add((record, (p0, p1, p2, p3)))
    return Counter(record + (arrival_date(*parts[:3]),) for record, parts in kept)


def current_rows(rows):
    return Counter(
        (
            r.generated,
            None if r.properties is None else frozen(json.loads(r.properties)),
            r.geometry_type,
            floats(r.geometry_coordinates),
            floats(r.bbox),
            r.ingest_date,
        )
        for r in rows
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_diff(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    lines = [
        tuple(r)
        for r in spark.read.parquet(f"{root}/landing_lines.parquet")
        .select("line", "partition_0", "partition_1", "partition_2", "partition_3")
        .collect()
    ]
    new = new_rows(lines)
    current = current_rows(spark.read.parquet(f"{root}/warehouse_current.parquet").collect())
    want = {k: (current.get(k, 0), new.get(k, 0)) for k in set(new) | set(current) if current.get(k, 0) != new.get(k, 0)}
    got = {}
    for r in warehouse.warehouse_load_diff(spark, root).collect():
        key = (
            r.generated,
            None if r.properties is None else frozen(json.loads(r.properties)),
            r.geometry_type,
            floats(r.geometry_coordinates),
            floats(r.bbox),
            r.ingest_date,
        )
        assert key not in got
        got[key] = (r.current_copies, r.new_copies)
    assert got == want
