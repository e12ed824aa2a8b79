"""Document verdicts on small hand-made feed bodies, including malformed ones.

All bodies below are made up for the tests.
"""

import json

import pytest
from pyspark.sql import functions as F

from quakelake.operators import documents as D
from quakelake.operators import feed_audits


def doc(features=None, **over):
    body = {
        "type": "FeatureCollection",
        "metadata": {"generated": 1700000000000, "count": 1},
        "features": features if features is not None else [feature()],
        "bbox": [1.0, 2.0, 3.0, 4.0, 5.0, 6.0],
    }
    body.update(over)
    return body


def feature(**over):
    f = {
        "type": "Feature",
        "properties": {"mag": 1.5, "code": "x1", "tz": "None"},
        "geometry": {"type": "Point", "coordinates": [10.0, 20.0, 3.0]},
        "id": "aa1",
    }
    f.update(over)
    return f


def responses(spark, bodies):
    rows = []
    for i, b in enumerate(bodies):
        text = b if isinstance(b, str) or b is None else json.dumps(b)
        rows.append((i, i, "test_feed", 200, text))
    df = spark.createDataFrame(rows, "response_id long, fetch_run_id long, feed string, status int, body string")
    ts = F.timestamp_seconds(F.lit(1_775_000_000))
    return df.select(
        "response_id", "fetch_run_id", "feed", ts.alias("window_start"), ts.alias("window_end"),
        F.lit(1).alias("attempt"), ts.alias("requested_at"), "status", F.lit("u").alias("request_url"), "body",
    )


def verdicts(spark, bodies):
    got = D.checked_documents(responses(spark, bodies)).select("response_id", "stage", "reason", "position")
    return {r.response_id: (r.stage, r.reason, r.position) for r in got.collect()}


def test_edge_case_verdicts(spark):
    no_gen = doc()
    no_gen["metadata"] = {"count": 0}
    no_gen_empty = doc(features=[])
    no_gen_empty["metadata"] = {}
    cases = [
        (doc(), (None, None, None)),
        (doc(features=[]), (None, None, None)),
        ({k: v for k, v in doc().items() if k != "type"}, ("envelope", "type", None)),
        (doc(metadata=None), ("envelope", "metadata", None)),
        (doc(features=None) | {"features": None}, ("envelope", "features", None)),
        (no_gen_empty, (None, None, None)),
        (no_gen, ("record", "generated", 0)),
        (doc(features=[feature(), feature(geometry=None), feature()]), ("feature", "geometry", 1)),
        (doc(features=[feature(geometry={"type": "Polygon", "coordinates": [[1.0, 2.0]]})]), ("feature", "coordinates", 0)),
        (doc(features=[feature(geometry={"type": "Point", "coordinates": [1.0, None]})]), ("feature", "coordinates", 0)),
        (doc(features=[feature(geometry={"type": "Point", "coordinates": ["x", 1]})]), ("feature", "coordinates", 0)),
        (doc(features=[feature(geometry={"type": "Point", "coordinates": []})]), (None, None, None)),
        (doc(features=[feature(geometry={"type": "Blob", "coordinates": [999.0, -999.0]})]), (None, None, None)),
        (doc(features=[feature(geometry={"type": None, "coordinates": [1]})]), ("feature", "geometry_type", 0)),
        (doc(features=[feature(properties="text")]), ("feature", "properties", 0)),
        (doc(bbox=[1.0, None]), ("envelope", "bbox", None)),
        (doc(bbox=None), (None, None, None)),
        (doc(extra_key=1, metadata={"generated": "123", "other": True}), (None, None, None)),
        ('{"type": "FeatureCollection", "metadata": {', ("envelope", "unparseable", None)),
        ("<html>busy</html>", ("envelope", "unparseable", None)),
        ("[1, 2]", ("envelope", "unparseable", None)),
    ]
    got = verdicts(spark, [c[0] for c in cases])
    for i, (_, expected) in enumerate(cases):
        assert got[i] == expected, (i, got[i], expected)


def test_lax_coercion(spark):
    body = doc(
        metadata={"generated": "123", "count": 2.9},
        features=[feature(geometry={"type": "Point", "coordinates": ["1.5", 2, -3e2]})],
    )
    df = D.flat_records(responses(spark, [body]))
    row = df.collect()[0]
    assert row.generated == 123
    assert row.geometry_coordinates == [1.5, 2.0, -300.0]
    assert row.bbox == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]


def test_properties_and_bbox_missing_are_null(spark):
    f = feature()
    del f["properties"]
    body = doc(features=[f])
    del body["bbox"]
    row = D.with_properties_text(D.flat_records(responses(spark, [body]))).collect()[0]
    assert row.properties is None and row.bbox is None


@pytest.mark.parametrize("value,expected", [("None", "None"), (5, 5), (None, None)])
def test_properties_pass_through_unchanged(spark, value, expected):
    body = doc(features=[feature(properties={"tz": value})])
    row = D.with_properties_text(D.flat_records(responses(spark, [body]))).collect()[0]
    assert json.loads(row.properties) == {"tz": expected}


def test_reasons_come_from_the_documented_lists(spark):
    from quakelake.operators import validate as V

    bodies = [doc(features=[feature(geometry=None)]), "{", doc(metadata=None)]
    stages = {"envelope": V.ENVELOPE_REASONS, "feature": V.FEATURE_REASONS, "record": V.RECORD_REASONS}
    for stage, reason, _ in verdicts(spark, bodies).values():
        assert reason in stages[stage]


def test_header_integers_of_any_size_pass(spark):
    bodies, expected = [], []
    for value, ok in ((99999999999999999999, True), (1e30, True), ("99999999999999999999", True), ("-7", True), ("7x", False), (True, False)):
        body = doc()
        body["metadata"]["count"] = value
        bodies.append(body)
        expected.append((None, None, None) if ok else ("envelope", "metadata", None))
    assert [verdicts(spark, bodies)[i] for i in range(len(bodies))] == expected


def test_versions_are_counted_by_value(spark, tmp_path):
    bodies = [json.dumps(doc(features=[feature(properties={"updated": 0})])).replace(": 0}", f": {updated}}}") for updated in ("1700000000000", "1.7e12", "1700000000000.0", "5")]
    responses(spark, bodies).write.parquet(f"{tmp_path}/feed_responses.parquet")
    [row] = feed_audits.repeated_event_codes(spark, str(tmp_path)).collect()
    assert (row.documents, row.versions) == (4, 2)
