"""Bodies and lines must be one JSON object; numbers count by value.

All values below are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from quakelake.functions.json_values import canonical_json, one_object
from quakelake.operators.landing import distinct_records, parse_landing

NOT_ONE_OBJECT = [
    None, "", " ", "[]", "[1]", "3", "null", '"x"', '{"a":1} garbage', '{"a":1}{"b":2}', '{"a":1},{"b":2}',
    '{"a":1},"end"', '{"a":1', '{"a":1}]', "<html>",
]


def test_exactly_one_object(spark):
    good = ['{"a":1}', ' {"a": {"b": [1, 2]}} \n', "{}", '{"a":"] ,\\"end\\""}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(NOT_ONE_OBJECT + good)], "i int, t string")
    read = {r["i"]: r["ok"] for r in rows.select("i", one_object(F.col("t")).isNotNull().alias("ok")).collect()}
    assert [i for i, ok in read.items() if ok] == list(range(len(NOT_ONE_OBJECT), len(read)))


def test_oversize_text_fails_loudly(spark):
    text = F.concat(F.lit('{"a":"'), F.repeat(F.lit("x"), 130 << 20), F.lit('"}'))
    with pytest.raises(Exception, match="exceeds 128 MiB"):
        spark.range(1).select(one_object(text).isNotNull().alias("ok")).collect()


def test_equal_numbers_are_written_alike(spark):
    groups = [
        ['{"m":1e2,"x":[{"y":5.0}]}', '{"m":100,"x":[{"y":5}]}', '{"m":100.00,"x":[{"y":0.5E1}]}'],
        ['{"m":"1e2"}'], ['{"m":"100"}'], ['{"m":1.5}', '{"m":15e-1}'], ['{"m":-2e3}', '{"m":-2000}'],
        ['{"m":"a\\"1e2 5.0"}'], ['{"m":1e20}', '{"m":100000000000000000000}'], ['{"m":0}', '{"m":0.0}', '{"m":0e5}'],
    ]
    rows = spark.createDataFrame([(i, t) for i, g in enumerate(groups) for t in g], "i int, t string")
    written = rows.select("i", canonical_json(F.parse_json("t")).alias("t")).distinct().collect()
    assert sorted(r["i"] for r in written) == list(range(len(groups))), written


def test_records_with_equal_numbers_are_one(spark):
    lines = ['{"generated":1,"properties":{"m":1e2,"d":{"k":7.0}}}', '{"generated":1,"properties":{"m":100,"d":{"k":7}}}']
    rows = [(line, "2026", "04", "07", "08") for line in lines]
    table = spark.createDataFrame(rows, "line string, " + ", ".join(f"partition_{k} string" for k in range(4)))
    assert [r["copies"] for r in distinct_records(parse_landing(table)).collect()] == [2]
