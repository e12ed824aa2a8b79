"""Encoded lines parse back to exactly the flat records, nulls kept."""

import json

import pytest

from quakelake.operators import documents, encode

KEYS = {"generated", "properties", "geometry_type", "geometry_coordinates", "bbox"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lines_round_trip(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    lines = {(r.response_id, r.position): (r.line, r.line_bytes) for r in encode.ndjson_encode(spark, root).collect()}
    records = {
        (r.response_id, r.position): r
        for r in documents.flatten_record(spark, root).collect()
    }
    assert set(lines) == set(records)
    for key, (line, size) in lines.items():
        assert "\n" not in line and "\r" not in line
        assert size == len(line.encode("utf-8")) + 1
        value = json.loads(line)
        assert set(value) == KEYS
        rec = records[key]
        assert value["generated"] == rec.generated
        assert value["properties"] == (None if rec.properties is None else json.loads(rec.properties))
        assert value["geometry_type"] == rec.geometry_type
        assert value["geometry_coordinates"] == list(rec.geometry_coordinates)
        assert value["bbox"] == (None if rec.bbox is None else list(rec.bbox))
