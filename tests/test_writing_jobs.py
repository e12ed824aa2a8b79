"""Jobs that write: whole publishes, empty inputs, compaction and landing, from start to end."""

import pytest
from pyspark.sql import functions as F

from quakelake.functions.json_values import number_text
from quakelake.operators.feed_audits import feed_coverage_gaps
from quakelake.operators.landing import landing_scan
from quakelake.plans import catalog, compaction, ingest, warehouse
from quakelake.sinks import files
from quakelake.sources import landing_files


def line(k, hour="08", text='{"generated":%d,"properties":{"code":"c%d"}}'):
    return (text % (k, k), "2026", "04", "07", hour, f"f{k}", 1)


LINES = "line string, partition_0 string, partition_1 string, partition_2 string, partition_3 string, file_path string, line_no int"


def test_a_failed_switch_keeps_the_old_rows(spark, tmp_path, monkeypatch):
    destination = f"{tmp_path}/warehouse"
    assert warehouse.read_warehouse(spark, destination).count() == 0
    report = warehouse.load(spark, spark.createDataFrame([line(1), line(1), line(2)], LINES), destination)
    assert (report.source_rows, report.parsed_rows, report.output_rows) == (3, 3, 2)

    def broken(*_):
        raise OSError("lost the connection")

    with monkeypatch.context() as patch:
        patch.setattr(files, "switch_pointer", broken)
        with pytest.raises(OSError):
            warehouse.load(spark, spark.createDataFrame([line(3)], LINES), destination)
    assert sorted(r["generated"] for r in warehouse.read_warehouse(spark, destination).collect()) == [1, 2]


def test_publishes_replace_rows_and_do_not_pile_up(spark, tmp_path):
    destination = f"{tmp_path}/warehouse"
    for k in (4, 5, 6, 6):
        warehouse.load(spark, spark.createDataFrame([line(k)], LINES), destination)
        assert [r["generated"] for r in warehouse.read_warehouse(spark, destination).collect()] == [k]
    assert len(list((tmp_path / "warehouse" / "versions").iterdir())) == 2


def test_an_empty_selection_loads_nothing(spark, tmp_path, data_dir):
    destination = f"{tmp_path}/warehouse"
    table = spark.createDataFrame([line(1)], LINES)
    warehouse.load(spark, table, destination)
    assert not warehouse.load(spark, table.limit(0), destination).loaded
    assert warehouse.read_warehouse(spark, destination).count() == 1
    root = f"{tmp_path}/tables"
    spark.read.parquet(f"{data_dir}/sf0.001/landing_lines.parquet").limit(0).write.parquet(f"{root}/landing_lines.parquet")
    assert warehouse.process_landing_to_warehouse(spark, root).count() == 0


def test_rejected_lines_and_records_add_up(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = f"{data_dir}/{folder}"
        rejects = warehouse.landing_rejects(spark, root).collect()
        total = spark.read.parquet(f"{root}/landing_lines.parquet").count()
        assert rejects and sum(r["copies"] for r in rejects) + landing_scan(spark, root).count() == total


def test_numbers_in_headers_keep_their_form(spark):
    written = {"5": "5", "5.0": "5.0", "1.50": "1.5", "1e2": "100.0", "12345678901.5": "12345678901.5", "2e10": "20000000000.0", "0.0002": "0.0002", '"x"': "x"}
    rows = spark.createDataFrame([(k,) for k in written], "t string")
    read = rows.select("t", number_text(F.parse_json("t")).alias("text")).collect()
    assert {r["t"]: r["text"] for r in read} == written


def test_no_accepted_document_lands_nothing(spark, tmp_path, data_dir):
    root = f"{tmp_path}/tables"
    responses = spark.read.parquet(f"{data_dir}/sf0.001/feed_responses.parquet")
    responses.withColumn("body", F.lit("{} trailing")).write.parquet(f"{root}/feed_responses.parquet")
    assert ingest.ingest_feed_to_landing(spark, root).count() == 0
    assert ingest.landing_write(spark, root).count() == 0


def test_compaction_copies_lines_and_never_adds_files(spark, tmp_path):
    rows = [line(k, "09") for k in range(40)] + [("cut short\r", "2026", "04", "07", "09", "f0", 2), line(50, "10")]
    table = spark.createDataFrame(rows, LINES)
    one_file = table.withColumn("file_path", F.lit("f"))
    for target, most, lines in ((100, 1, one_file), (1 << 20, 1, table)):
        path = f"{tmp_path}/landing-{target}"
        compaction.compact(spark, lines, path, target)
        back = landing_files.read_keyed(spark, files.published(spark, path)).collect()
        assert sorted((r["line"], r["partition_3"]) for r in back) == sorted((r[0], r[4]) for r in rows)
        assert len({r["file_path"] for r in back if r["partition_3"] == "09"}) <= most


def test_a_window_between_hours_covers_only_whole_hours(spark, tmp_path, data_dir):
    responses = spark.read.parquet(f"{data_dir}/sf0.001/feed_responses.parquet").where("status = 200")
    accepted = ingest.document_outcomes(responses).where("accepted").limit(1).select("response_id")
    one = responses.join(accepted, "response_id").select(responses.columns)
    one = one.withColumn("window_start", F.expr("timestamp'2026-04-05 00:30:00Z'"))
    one.withColumn("window_end", F.expr("timestamp'2026-04-05 02:30:00Z'")).write.parquet(f"{tmp_path}/feed_responses.parquet")
    gaps = feed_coverage_gaps(spark, str(tmp_path), "2026-04-05T00:00:00Z", "2026-04-05T04:00:00Z")
    assert sorted(r["h"] for r in gaps.select(F.hour("hour_start").alias("h")).collect()) == [0, 2, 3]


def test_a_crawl_decodes_each_line_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def seen(text):
        read.add(1)
        return text

    lines = spark.createDataFrame([line(k) for k in range(20)], LINES).withColumn("line", F.udf(seen, "string")("line"))
    known = spark.createDataFrame([], "partition_0 string, partition_1 string, partition_2 string, partition_3 string, location string, registered_at timestamp")
    catalog.crawl(spark, lines, known, f"{tmp_path}/catalog", "landing")
    assert read.value == 20
    assert spark.read.parquet(f"{tmp_path}/catalog.schema").count() == 3
