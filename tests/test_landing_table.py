"""Crawls keep the catalog's table of landed lines in line with its folders.

The lines below are made up for the test.
"""

import datetime as dt
import shutil

import pytest

from quakelake.operators.landing import PARTITIONS
from quakelake.plans import landing_table


def land(spark, path, day, hour, *lines):
    rows = [(line, "2026", "04", day, hour) for line in lines]
    df = spark.createDataFrame(rows, "value string, " + ", ".join(f"{p} string" for p in PARTITIONS))
    df.write.mode("append").partitionBy(*PARTITIONS).text(path)


def crawl(spark, path, store, day):
    landing_table.crawl_folders(spark, path, "landed_test", store, dt.datetime(2026, 4, day, 10), overlap=0)


def test_crawls_widen_the_schema_and_follow_the_folders(spark, tmp_path):
    path, store = str(tmp_path / "landing"), str(tmp_path / "store")
    land(spark, path, "01", "07", '{"generated": 1, "properties": {"mag": 1}}', "{cut")
    crawl(spark, path, store, 1)
    land(spark, path, "01", "07", '{"generated": 2, "properties": {"mag": 1.5, "felt": null}}')
    land(spark, path, "02", "08", '{"generated": 3.5, "bbox": [1], "properties": null}')
    land(spark, path, None, None, '{"note": "x"}')
    crawl(spark, path, store, 2)
    table = spark.table("landed_test")
    assert dict(table.dtypes) == {"bbox": "variant", "generated": "double", "note": "string", "properties": "variant"} | dict.fromkeys(PARTITIONS, "string")
    one_day = table.where("partition_0 = '2026' and partition_1 = '04' and partition_2 = '02'")
    assert [row.generated for row in one_day.collect()] == [3.5]
    assert len(one_day.inputFiles()) == 1 and len(table.inputFiles()) > 3
    rows = [tuple(r)[1:] for r in landing_table.crawl_log(spark, store).orderBy("crawl_at").collect()]
    assert rows == [
        (1, 1, 3, "generated:long,properties:object,properties.mag:long"),
        (2, 1, 6, "bbox:array,generated:double,note:string,properties.felt:null,properties.mag:double"),
    ]

    # A crawl that fails leaves the schema, the partitions and its own progress as they were.
    land(spark, path, "03", "09", '{"generated": "text"}')
    broken = pytest.MonkeyPatch()
    broken.setattr(landing_table, "_log", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        crawl(spark, path, store, 3)
    broken.undo()
    assert dict(spark.table("landed_test").dtypes)["generated"] == "double"
    assert spark.table("landed_test").where("partition_2 = '03'").count() == 0

    shutil.rmtree(f"{path}/partition_0=2026/partition_1=04/partition_2=02")
    crawl(spark, path, store, 4)
    assert dict(spark.table("landed_test").dtypes)["generated"] == "string"
    assert spark.table("landed_test").where("partition_2 = '02'").count() == 0
    assert spark.table("landed_test").where("partition_2 = '03'").count() == 1
    spark.sql("DROP VIEW landed_test")
