"""Kind inventories agree with a plain pass using the standard JSON decoder."""

import json

import pytest

from quakelake.operators import feed_audits
from quakelake.plans import catalog
from tests.test_documents_brute_force import decode, verdict


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "fraction"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def widest(kinds):
    if not kinds:
        return "null"
    if "string" in kinds:
        return "string"
    if kinds <= {"integer"}:
        return "long"
    if kinds <= {"integer", "fraction"}:
        return "double"
    if len(kinds) == 1:
        return next(iter(kinds))
    return "string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_schema_infer(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    stats = {}
    for r in spark.read.parquet(f"{root}/landing_lines.parquet").select("line").collect():
        try:
            v = json.loads(r.line)
        except ValueError:
            continue
        if not isinstance(v, dict):
            continue
        pairs = list(v.items())
        if isinstance(v.get("properties"), dict):
            pairs += [("properties." + k, x) for k, x in v["properties"].items()]
        for path, x in pairs:
            s = stats.setdefault(path, [0, 0, set()])
            s[0] += 1
            if x is not None:
                s[1] += 1
                s[2].add(kind(x))
    want = {p: (widest(k), n, nn) for p, (n, nn, k) in stats.items()}
    got = {r.field_path: (r.json_type, r.present, r.non_null) for r in catalog.schema_infer(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_property_key_inventory(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = spark.read.parquet(f"{root}/feed_responses.parquet").filter("status = 200").collect()
    stats = {}
    for r in rows:
        if verdict(r.body) != (None, None, None):
            continue
        for f in decode(r.body)["features"]:
            props = f.get("properties")
            if not isinstance(props, dict):
                continue
            for k, x in props.items():
                s = stats.setdefault(k, [0, 0, set(), r.window_start])
                s[0] += 1
                if x is not None:
                    s[1] += 1
                    s[2].add(kind(x))
                s[3] = min(s[3], r.window_start)
    want = {k: (n, nn, ",".join(sorted(ks)), w) for k, (n, nn, ks, w) in stats.items()}
    got = {
        r.key: (r.features, r.non_null, r.kinds, r.first_window)
        for r in feed_audits.property_key_inventory(spark, root).collect()
    }
    assert got == want
