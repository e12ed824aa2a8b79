"""Studies of seismicity: aftershock sequences, and how often each magnitude occurs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakelake.operators.events import DAY_MS, located_events, with_mainshocks
from quakelake.session import scratch_dir
from quakelake.sinks.files import discard
from quakelake.sources.tables import warehouse_current

CELL_DEGREES = 5
# Half the step between two magnitudes that are rounded to one decimal.
HALF_STEP = 0.05


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def aftershock_families(linked: DataFrame, folder: str) -> DataFrame:
    """One row for each sequence of ``linked`` events, named after the mainshock at its root.

    Aftershocks are first summed up by their direct mainshock, so a large
    sequence never meets in one task. Only mainshocks are then followed upwards,
    each round twice as far as the one before. ``folder`` takes the tables
    between the rounds.
    """
    linked = _stored(linked, folder, "linked")
    main = F.col("main")
    direct = linked.where(main.isNotNull()).groupBy(
        main["main_net"].alias("net"), main["main_code"].alias("code"), (-main["weak"]).alias("mag"), main["main_time"].alias("time")
    )
    direct = direct.agg(F.count("*").alias("shocks"), F.max("mag").alias("largest"), F.max("time").alias("latest"))
    own = linked.select("net", "code", main["main_net"].alias("up_net"), main["main_code"].alias("up_code"))
    steps = F.col("up_net").isNotNull().cast("int").alias("steps")
    up = [F.coalesce("up_net", "net").alias("up_net"), F.coalesce("up_code", "code").alias("up_code")]
    nodes = _stored(direct.join(own, ["net", "code"]).select(*direct.columns, *up, steps), folder, "climb-0")
    discard(nodes.sparkSession, f"{folder}/linked")

    climbed, turn = nodes.agg(F.sum("steps")).first()[0], 0
    while climbed:
        turn += 1
        above = nodes.selectExpr("net as up_net", "code as up_code", "up_net as top_net", "up_code as top_code", "steps as more")
        higher = nodes.join(above, ["up_net", "up_code"]).select(
            *direct.columns, F.col("top_net").alias("up_net"), F.col("top_code").alias("up_code"), (F.col("steps") + F.col("more")).alias("steps")
        )
        nodes = _stored(higher, folder, f"climb-{turn}")
        discard(nodes.sparkSession, f"{folder}/climb-{turn - 1}")
        before, climbed = climbed, nodes.agg(F.sum("steps")).first()[0]
        if climbed == before:
            break

    families = nodes.groupBy("up_net", "up_code").agg(
        F.sum("shocks").alias("aftershocks"),
        (F.max("steps") + 1).alias("generations"),
        F.max("largest").alias("largest_mag"),
        F.max("latest").alias("latest"),
        # The root is the one node of its family that takes no step.
        F.max(F.when(F.col("steps") == 0, F.struct("mag", "time"))).alias("root"),
    )
    return families.select(
        F.col("up_net").alias("net"),
        F.col("up_code").alias("code"),
        "root.mag",
        "aftershocks",
        "generations",
        "largest_mag",
        ((F.col("latest") - F.col("root.time")) / DAY_MS).alias("duration_days"),
    )


def aftershock_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Each earthquake sequence of the warehouse: its mainshock, and how many aftershocks followed, for how long and how strong."""
    linked = with_mainshocks(located_events(warehouse_current(spark, root)))
    return aftershock_families(linked, scratch_dir(spark, "aftershock_sequences"))


def frequency_by_cell(events: DataFrame) -> DataFrame:
    """The Gutenberg-Richter a and b of ``events`` (mag, lon, lat) in cells of five degrees.

    Magnitudes are rounded to one decimal. The most frequent one counts as the
    least that is recorded completely, and b is the maximum-likelihood estimate
    from there on. Rows are counted by cell and magnitude first, so that a busy
    cell is a few rows when it is judged.
    """
    lon = F.when(F.col("lon") == 180, -180.0).otherwise(F.col("lon"))
    lat = F.least(F.col("lat"), F.lit(90.0 - CELL_DEGREES))
    edges = [(F.floor(x / CELL_DEGREES) * CELL_DEGREES).cast("int").alias(name) for x, name in ((lon, "cell_lon"), (lat, "cell_lat"))]
    counts = events.groupBy(*edges, F.round("mag", 1).alias("m")).agg(F.count("*").alias("held"))
    cell = Window.partitionBy("cell_lon", "cell_lat")
    common = F.max(F.struct("held", "m")).over(cell)["m"]
    complete = F.col("m") >= F.col("mc")
    cells = counts.withColumn("mc", common).groupBy("cell_lon", "cell_lat", "mc").agg(
        F.sum("held").alias("events"),
        F.sum(F.when(complete, F.col("held"))).alias("n"),
        F.sum(F.when(complete, F.col("held") * (F.col("m") - F.col("mc")))).alias("above"),
    )
    b = F.lit(math.log10(math.e)) / (F.col("above") / F.col("n") + HALF_STEP)
    cells = cells.withColumn("b", b)
    a = F.log10("n") + F.col("b") * F.col("mc")
    return cells.select("cell_lon", "cell_lat", "events", "mc", "n", a.alias("a"), "b", (F.col("b") / F.sqrt("n")).alias("b_error"))


def magnitude_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How the number of independent earthquakes of the warehouse falls with magnitude, by region."""
    linked = with_mainshocks(located_events(warehouse_current(spark, root)))
    return frequency_by_cell(linked.where("main is null"))
