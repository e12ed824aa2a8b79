"""Batch packing agrees with a plain sequential packer."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quakelake.operators.encode import batch_rows, batch_starts


def sequential(sizes, max_records=498, max_bytes=4_000_000):
    batches, current, total = [], [], 0
    for i, s in enumerate(sizes):
        if current and (len(current) >= max_records or total + s > max_bytes):
            batches.append(current)
            current, total = [], 0
        current.append(i)
        total += s
    if current:
        batches.append(current)
    return [len(b) for b in batches]


def packed(spark, cases, **caps):
    df = spark.createDataFrame([(i, c, c) for i, c in enumerate(cases)], "doc long, lines array<int>, line_bytes array<int>")
    out = [[] for _ in cases]
    for r in batch_rows(df.withColumn("starts", batch_starts(F.col("line_bytes"), **caps)), "doc").orderBy("doc", "batch_no").collect():
        assert r.first == sum(out[r.doc]) and r.batch_no == len(out[r.doc])
        assert r.lines == r.line_bytes == cases[r.doc][r.first : r.first + len(r.lines)]
        out[r.doc].append(len(r.lines))
    return out


def test_caps_edge_cases(spark):
    cases = [[10] * 498, [10] * 499, [10] * 1000, [2_000_000, 2_000_000, 10], [10, 4_000_001, 10], [4_000_000, 1]]
    assert packed(spark, cases) == [[498], [498, 1], [498, 498, 4], [2, 1], [1, 1, 1], [1, 1]]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.integers(min_value=1, max_value=60), min_size=0, max_size=40), min_size=1, max_size=20))
def test_matches_sequential_packer(spark, cases):
    assert packed(spark, cases, max_records=7, max_bytes=100) == [sequential(c, 7, 100) for c in cases]
