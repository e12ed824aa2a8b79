"""Feed audits over accepted documents agree with a plain pass."""

import json

import pytest

from quakelake.operators import feed_audits
from tests.test_documents_brute_force import decode, is_number, lax_int, text_of, verdict


def accepted(spark, root):
    rows = spark.read.parquet(f"{root}/feed_responses.parquet").filter("status = 200").collect()
    return [(r, decode(r.body)) for r in rows if verdict(r.body) == (None, None, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_audits(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    docs = accepted(spark, root)

    seen = {}
    late, ranges, counts = set(), set(), set()
    for r, doc in docs:
        gen = lax_int(doc["metadata"].get("generated"))
        declared = doc["metadata"].get("count")
        declared = lax_int(declared) if declared is not None else None
        if declared is None or declared != len(doc["features"]):
            counts.add((r.response_id, declared, len(doc["features"])))
        ws_ms = int(r.window_start.timestamp() * 1000)
        for pos, f in enumerate(doc["features"]):
            fid = text_of(f.get("id")) if not isinstance(f.get("id"), float) else None
            props = f.get("properties") if isinstance(f.get("properties"), dict) else None
            if fid is not None:
                s = seen.setdefault(fid, [set(), [], set()])
                s[0].add(r.response_id)
                s[1].append(gen)
                upd = None if props is None else props.get("updated")
                if upd is not None:
                    s[2].add(json.dumps(upd))
            t = None if props is None else props.get("time")
            if is_number(t) and int(t) < ws_ms:
                late.add((r.response_id, pos, fid, int(t), ws_ms - int(t)))
            c = [float(x) for x in f["geometry"]["coordinates"]]
            problem = (
                "count" if len(c) != 3
                else "longitude" if not -180 <= c[0] <= 180
                else "latitude" if not -90 <= c[1] <= 90
                else None
            )
            if problem:
                ranges.add((r.response_id, pos, len(c), problem))

    want_repeats = {
        fid: (len(ids), min(g for g in gens if g is not None), max(g for g in gens if g is not None), len(vs))
        for fid, (ids, gens, vs) in seen.items()
        if len(ids) > 1
    }
    got_repeats = {
        r.feature_id: (r.documents, r.first_generated, r.last_generated, r.versions)
        for r in feed_audits.repeated_event_codes(spark, root).collect()
    }
    assert got_repeats == want_repeats
    got_late = {
        (r.response_id, r.position, r.feature_id, r.event_time_ms, r.lag_ms)
        for r in feed_audits.late_published_events(spark, root).collect()
    }
    assert got_late == late
    got_ranges = {tuple(r) for r in feed_audits.coordinate_range_audit(spark, root).collect()}
    assert got_ranges == ranges
    got_counts = {tuple(r) for r in feed_audits.metadata_count_audit(spark, root).collect()}
    assert got_counts == counts
