"""Crawl partition actions agree with plain set operations."""

from collections import Counter

import pytest

from quakelake.plans import catalog

PARTS = ["partition_0", "partition_1", "partition_2", "partition_3"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_partition_actions(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    present = Counter(
        tuple(r)
        for r in spark.read.parquet(f"{root}/landing_lines.parquet").select(*PARTS).collect()
        if all(v is not None for v in r)
    )
    known = {tuple(r) for r in spark.read.parquet(f"{root}/catalog_partitions.parquet").select(*PARTS).collect()}
    want = {p: ("keep" if p in known else "add", n) for p, n in present.items()}
    want.update({p: ("drop", 0) for p in known - set(present)})
    got = {tuple(r[:4]): (r.action, r.rows) for r in catalog.crawl_landing_catalog(spark, root).collect()}
    assert got == want
