"""Landing semantics: arrival dates, per-hour deduplication, and the load result."""

import json

from pyspark.sql import functions as F

from quakelake.functions.time_parts import ingest_date
from quakelake.operators import landing


def test_ingest_date_parts(spark):
    rows = [("2026", "04", "07"), ("2026", "4", "07"), ("manual-upload", None, None), ("2026", "04", "0x"), ("20", "2604", "07")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = [r[0] for r in df.select(ingest_date(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [20260407, None, None, None, 20260407]


def lines_frame(spark, rows):
    return spark.createDataFrame(
        rows, "line string, partition_0 string, partition_1 string, partition_2 string, partition_3 string"
    )


def test_dedup_is_per_arrival_hour(spark):
    # Made-up records for the test.
    rec = json.dumps({"generated": 1, "properties": {"b": 1, "a": 2}, "geometry_type": "Point",
                      "geometry_coordinates": [1.0, 2.0], "bbox": None})
    same_reordered = '{"generated": 1, "properties": {"a": 2, "b": 1}, "geometry_type": "Point", "geometry_coordinates": [1, 2], "bbox": null}'
    rows = [
        (rec, "2026", "04", "07", "08"),
        (same_reordered, "2026", "04", "07", "08"),
        (rec, "2026", "04", "07", "09"),
        (rec + "\r", "2026", "04", "07", "09"),
        ('{"generated": 1, "prop', "2026", "04", "07", "09"),
    ]
    out = landing.load_result(lines_frame(spark, rows)).collect()
    assert len(out) == 2
    assert {r.ingest_date for r in out} == {20260407}


def brute_force_load(rows):
    kept = set()
    for line, *parts in rows:
        try:
            v = json.loads(line)
        except ValueError:
            continue
        if not isinstance(v, dict):
            continue
        props = v.get("properties")
        key = (
            v.get("generated"),
            None if props is None else json.dumps(props, sort_keys=True),
            v.get("geometry_type"),
            None if v.get("geometry_coordinates") is None else tuple(float(x) for x in v["geometry_coordinates"]),
            None if v.get("bbox") is None else tuple(float(x) for x in v["bbox"]),
            *parts,
        )
        kept.add(key)
    return len(kept)


def test_load_row_count_matches_brute_force(spark, odd):
    table = spark.read.parquet(f"{odd}/landing_lines.parquet").select(
        "line", "partition_0", "partition_1", "partition_2", "partition_3"
    )
    rows = [tuple(r) for r in table.collect()]
    assert landing.load_result(table).count() == brute_force_load(rows)
