"""Events recovered from rejected documents, against a plain pass over every body."""

import json

import pytest

from quakelake.operators.salvage import salvaged_events
from tests.test_documents_brute_force import decode, envelope_reason, feature_reason, is_number, lax_int, text_of, verdict


def plain(bodies):
    held, best = set(), {}
    for response_id, body in bodies:
        doc = decode(body)
        if envelope_reason(doc):
            continue
        stage = verdict(body)[0]
        generated = lax_int(doc["metadata"].get("generated"))
        for position, feature in enumerate(doc["features"]):
            if stage is None:
                held.add(text_of(feature.get("id")))
            elif stage == "feature" and generated is not None and feature_reason(feature) is None and feature.get("id") is not None:
                updated = (feature.get("properties") or {}).get("updated")
                rank = (updated if is_number(updated) else float("-inf"), generated, response_id, -position)
                key = text_of(feature["id"])
                if key not in best or rank > best[key][0]:
                    best[key] = rank, feature
    return {
        key: (rank[2], -rank[3], rank[1], feature.get("properties"), feature["geometry"]["type"])
        for key, (rank, feature) in best.items()
        if key not in held
    }


def found(table):
    return {
        r.feature_id: (r.response_id, r.position, r.generated, r.properties and json.loads(r.properties), r.geometry_type)
        for r in salvaged_events(table).collect()
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recorded_documents(spark, data_dir, folder):
    table = spark.read.parquet(f"{data_dir}/{folder}/feed_responses.parquet")
    expected = plain(table.where("status = 200").select("response_id", "body").collect())
    assert found(table) == expected and expected


def test_latest_feature_wins_and_accepted_documents_count(spark):
    def feature(key, **props):
        return {"type": "Feature", "id": key, "geometry": {"type": "Point", "coordinates": [1, 2, 3]}, "properties": props}

    def body(generated, *features):
        return json.dumps({"type": "FeatureCollection", "metadata": {"generated": generated}, "features": features})

    bad = {"type": "Feature", "geometry": None}
    bodies = [
        body(5, feature("a", updated=3), bad, feature("a", updated=3), feature("b"), feature(None)),
        body(4, feature("a", updated="9"), bad, feature("c", updated=1), feature("d", updated=2)),
        body(6, feature("c")),
        body(None, feature("e"), bad),
        body(7, bad, feature("b", updated=-1), feature(12)),
        "{",
        None,
    ]
    schema = "response_id long, fetch_run_id long, feed string, window_start timestamp, window_end timestamp, requested_at timestamp, status int, body string"
    table = spark.createDataFrame([(k, k, "f", None, None, None, 200, text) for k, text in enumerate(bodies)], schema)
    got = found(table.union(table))
    assert got == plain(enumerate(bodies))
    assert {key: value[:2] for key, value in got.items()} == {"a": (0, 0), "b": (4, 1), "d": (1, 3), "12": (4, 2)}
    assert found(table.limit(0)) == {}
