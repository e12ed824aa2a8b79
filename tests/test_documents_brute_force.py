"""Document verdicts and flat records agree with a plain Python reading of the rules.

The checker below decodes each fetched body with the standard JSON decoder
and applies the validation rules one object at a time; the Spark plan must
give the same verdict for every response and the same records for every
accepted document.
"""

import json
import re

import pytest

from quakelake.operators import documents as D

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER_TEXT = re.compile(r"\s*[+-]?[0-9]+\s*")
ABSENT = object()


def no_constants(name):
    raise ValueError(name)


def decode(body):
    if body is None:
        return None
    try:
        value = json.loads(body, parse_constant=no_constants)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def str_or_num(v):
    return isinstance(v, str) or is_number(v)


def lax_int(v):
    if is_number(v):
        return int(v)
    if isinstance(v, str) and INTEGER_TEXT.fullmatch(v):
        return int(v)
    return None


def numeric_list(v):
    return isinstance(v, list) and all(is_number(x) or (isinstance(x, str) and DECIMAL.fullmatch(x)) for x in v)


def envelope_reason(doc):
    if doc is None:
        return "unparseable"
    if not str_or_num(doc.get("type")):
        return "type"
    meta = doc.get("metadata", ABSENT)
    if not isinstance(meta, dict):
        return "metadata"
    for k in ("generated", "status", "count"):
        v = meta.get(k)
        if v is not None and lax_int(v) is None:
            return "metadata"
    for k in ("url", "title", "api"):
        v = meta.get(k)
        if v is not None and not str_or_num(v):
            return "metadata"
    if not isinstance(doc.get("features", ABSENT), list):
        return "features"
    bbox = doc.get("bbox")
    if bbox is not None and not numeric_list(bbox):
        return "bbox"
    return None


def feature_reason(f):
    if not isinstance(f, dict):
        return "feature"
    if not str_or_num(f.get("type")):
        return "type"
    g = f.get("geometry")
    if not isinstance(g, dict):
        return "geometry"
    if not str_or_num(g.get("type")):
        return "geometry_type"
    if not numeric_list(g.get("coordinates", ABSENT)):
        return "coordinates"
    p = f.get("properties")
    if p is not None and not isinstance(p, dict):
        return "properties"
    i = f.get("id")
    if i is not None and not str_or_num(i):
        return "id"
    return None


def verdict(body):
    doc = decode(body)
    why = envelope_reason(doc)
    if why:
        return ("envelope", why, None)
    for pos, f in enumerate(doc["features"]):
        why = feature_reason(f)
        if why:
            return ("feature", why, pos)
    if doc["features"] and lax_int(doc["metadata"].get("generated")) is None:
        return ("record", "generated", 0)
    return (None, None, None)


def records(body):
    doc = decode(body)
    gen = lax_int(doc["metadata"].get("generated"))
    bbox = doc.get("bbox")
    for pos, f in enumerate(doc["features"]):
        coords = [float(x) for x in f["geometry"]["coordinates"]]
        yield pos, (gen, f.get("properties"), str(f["geometry"]["type"]), coords,
                    None if bbox is None else [float(x) for x in bbox])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_verdicts_and_records(spark, data_dir, folder):
    table = spark.read.parquet(f"{data_dir}/{folder}/feed_responses.parquet")
    bodies = {r.response_id: r.body for r in table.filter("status = 200").select("response_id", "body").collect()}
    got = {
        r.response_id: (r.stage, r.reason, r.position)
        for r in D.checked_documents(table).select("response_id", "stage", "reason", "position").collect()
    }
    expected = {rid: verdict(body) for rid, body in bodies.items()}
    assert got == expected

    flat = D.with_properties_text(D.flat_records(table)).collect()
    got_records = {
        (r.response_id, r.position): (
            r.generated,
            None if r.properties is None else json.loads(r.properties),
            r.geometry_type,
            list(r.geometry_coordinates),
            None if r.bbox is None else list(r.bbox),
        )
        for r in flat
    }
    want_records = {
        (rid, pos): rec
        for rid, body in bodies.items()
        if expected[rid] == (None, None, None)
        for pos, rec in records(body)
    }
    assert got_records == want_records


HEADER = ("generated", "url", "title", "status", "api", "count")


def text_of(v):
    if isinstance(v, str):
        return v
    if isinstance(v, int) and not isinstance(v, bool):
        return str(v)
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_header_fields_and_features(spark, data_dir, folder):
    table = spark.read.parquet(f"{data_dir}/{folder}/feed_responses.parquet")
    bodies = {r.response_id: r.body for r in table.filter("status = 200").select("response_id", "body").collect()}
    want_meta = {}
    for rid, body in bodies.items():
        doc = decode(body)
        if doc is None or not isinstance(doc.get("metadata"), dict):
            continue
        m = doc["metadata"]
        extra = sorted(k for k in m if k not in HEADER)
        want_meta[rid] = (
            lax_int(m.get("generated")) if m.get("generated") is not None else None,
            text_of(m.get("url")),
            text_of(m.get("title")),
            lax_int(m.get("status")) if m.get("status") is not None else None,
            text_of(m.get("api")),
            lax_int(m.get("count")) if m.get("count") is not None else None,
            ",".join(extra) if extra else None,
        )
    got_meta = {r[0]: tuple(r[1:]) for r in D.metadata_extract(spark, f"{data_dir}/{folder}").collect()}
    assert got_meta == want_meta

    want_feats = {}
    for rid, body in bodies.items():
        if verdict(body) != (None, None, None):
            continue
        feats = decode(body)["features"]
        for pos, f in enumerate(feats):
            want_feats[(rid, pos)] = (text_of(f.get("id")), text_of(f.get("type")), len(feats))
    got_feats = {
        (r.response_id, r.position): (r.feature_id, r.feature_type, r.feature_count)
        for r in D.explode_features(spark, f"{data_dir}/{folder}").collect()
    }
    assert got_feats == want_feats
