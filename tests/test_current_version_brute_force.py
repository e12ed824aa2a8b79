"""The current version of each event agrees with a plain pass over accepted documents."""

import pytest

from quakelake.operators import feed_audits
from tests.test_documents_brute_force import decode, is_number, lax_int, text_of, verdict


def current_versions(table_rows):
    best = {}
    for rid, body in table_rows:
        if verdict(body) != (None, None, None):
            continue
        doc = decode(body)
        generated = lax_int(doc["metadata"].get("generated"))
        for pos, f in enumerate(doc["features"]):
            fid = text_of(f.get("id")) if not isinstance(f.get("id"), float) else None
            if fid is None:
                continue
            props = f.get("properties") or {}
            updated = props.get("updated")
            updated = int(updated) if is_number(updated) else None
            rank = (updated is not None, updated or 0, generated if generated is not None else -(2**63), rid, -pos)
            mag = props.get("mag")
            status = props.get("status")
            row = (rid, pos, updated, float(mag) if is_number(mag) else None, status if isinstance(status, str) else None)
            if fid not in best or rank > best[fid][0]:
                best[fid] = (rank, row)
    return {fid: row for fid, (_, row) in best.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_version(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    table = spark.read.parquet(f"{root}/feed_responses.parquet").filter("status = 200")
    want = current_versions([(r.response_id, r.body) for r in table.select("response_id", "body").collect()])
    got = {
        r.feature_id: (r.response_id, r.position, r.updated_ms, r.mag, r.status)
        for r in feed_audits.event_current_version(spark, root).collect()
    }
    assert got == want
