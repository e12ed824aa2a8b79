"""Run-log monitoring: failure alerts, metric alarms and run timelines.

The run log mixes state changes of jobs and crawlers with per-minute metric
points of functions. A redelivered event repeats its whole row, so every
query first keeps one row per ``event_id`` (a shuffle on a uniform key).
Alarm rules are a small fixed lookup; they are broadcast only after their
size has been checked, and joined by shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakelake.functions.time_parts import period_start, seconds_between, utc_date
from quakelake.sources.tables import alarm_rules, run_events

# Alert name length limit, in characters.
ALERT_NAME_CHARS = 60

# Final states of job runs and crawls (exact case), and those that count as failures.
FINISHED_STATES = ("SUCCEEDED", "FAILED", "TIMEOUT", "STOPPED", "ERROR", "Succeeded", "Failed")
FAILED_STATES = ("FAILED", "TIMEOUT", "ERROR", "Failed")

ERRORS_METRIC = "Errors"


def unique_events(events: DataFrame) -> DataFrame:
    """One row per event id; redelivered copies are identical rows."""
    return events.dropDuplicates(["event_id"])


def enabled_rules(rules: DataFrame, source: str) -> DataFrame:
    return rules.filter(F.col("enabled") & (F.col("source") == source))


def alert_text(name: Column, env: Column) -> tuple[Column, Column]:
    """Alert subject ``{name} - {env}`` and message ``ALARM:\\n {name} failed in {env}!``,
    with the name cut to its first 60 characters."""
    short = F.substring(name, 1, ALERT_NAME_CHARS)
    subject = F.concat(short, F.lit(" - "), env)
    message = F.concat(F.lit("ALARM:\n "), short, F.lit(" failed in "), env, F.lit("!"))
    return subject, message


def state_matches(events: DataFrame, rules: DataFrame, source: str) -> DataFrame:
    """Events of ``source`` whose resource and state equal an enabled rule's, exactly."""
    ev = events.filter((F.col("source") == source) & F.col("state").isNotNull())
    r = enabled_rules(rules, source).select(
        "rule_id",
        F.col("resource_name").alias("rule_resource"),
        "match_state",
        F.col("environment").alias("rule_environment"),
        "topic",
    )
    joined = ev.join(
        r, (ev["resource_name"] == r["rule_resource"]) & (ev["state"] == r["match_state"]), "inner"
    )
    return joined.dropDuplicates(["event_id", "rule_id"])


def job_alerts(events: DataFrame, rules: DataFrame) -> DataFrame:
    matched = state_matches(events, rules, "job")
    subject, message = alert_text(F.col("resource_name"), F.coalesce("environment", "rule_environment"))
    return matched.select(
        "event_id", "rule_id", "event_time", subject.alias("subject"), message.alias("message"), "topic"
    )


def job_failure_alert(spark: SparkSession, root: str) -> DataFrame:
    """Alert subject and message for each failed run of a watched job."""
    return job_alerts(run_events(spark, root), alarm_rules(spark, root))


def crawler_failure_alert(spark: SparkSession, root: str) -> DataFrame:
    """Each failed crawl of a watched crawler, forwarded to its topic."""
    matched = state_matches(run_events(spark, root), alarm_rules(spark, root), "crawler")
    return matched.select("event_id", "rule_id", "run_id", "resource_name", "event_time", "message", "topic")


def error_points(events: DataFrame) -> DataFrame:
    """Error metric points of functions, one per event id."""
    return unique_events(
        events.filter((F.col("source") == "function") & (F.col("metric") == ERRORS_METRIC))
    )


def minute_error_windows(points: DataFrame) -> DataFrame:
    """Per function and whole UTC minute, summed errors, keeping minutes above zero."""
    grouped = points.groupBy("resource_name", F.window("event_time", "60 seconds").alias("w")).agg(
        F.sum("metric_value").alias("errors")
    )
    return grouped.filter(F.col("errors") > 0).select(
        "resource_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "errors"
    )


def ingest_error_alarm(spark: SparkSession, root: str) -> DataFrame:
    """Every minute in which an ingest function reported errors."""
    return minute_error_windows(error_points(run_events(spark, root)))


def run_timelines(events: DataFrame) -> DataFrame:
    """One row per job or crawler run: start, end, final state and duration."""
    ev = unique_events(events.filter(F.col("run_id").isNotNull()))
    moment = F.struct("event_time", "event_id")

    def latest(column: str) -> Column:
        """The column's value in the latest event that has one."""
        return F.max_by(column, F.when(F.col(column).isNotNull(), moment)).alias(column)

    runs = ev.groupBy("run_id").agg(
        *[latest(column) for column in ("resource_name", "source", "environment")],
        F.min("event_time").alias("started"),
        F.max("event_time").alias("ended"),
        F.max_by("state", moment).alias("final_state"),
        F.count(F.lit(1)).alias("events"),
    )
    return runs.select(
        "run_id",
        "resource_name",
        "source",
        "environment",
        "started",
        "ended",
        "final_state",
        F.coalesce(F.col("final_state").isin(*FINISHED_STATES), F.lit(False)).alias("finished"),
        seconds_between(F.col("ended"), F.col("started")).alias("duration_s"),
        "events",
    )


def run_state_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Start, end, final state and duration of every job or crawler run."""
    return run_timelines(run_events(spark, root))


def overlapping_runs(runs: DataFrame) -> DataFrame:
    """Runs that started while others of the same resource were going, with their number.

    A start adds one to the runs in progress and an end takes one away, so their
    number is a running sum. It is taken within each day and carried from day to
    day, so that a busy job's history is spread over many tasks. Of runs that
    start together, the one with the lesser id counts as the earlier.
    """
    lasting = F.col("ended") > F.col("started")
    start = F.struct(
        F.col("started").alias("at"), F.lit(1).alias("starts"), "run_id", F.when(lasting, 1).otherwise(0).alias("change")
    )
    end = F.struct(F.col("ended").alias("at"), F.lit(0).alias("starts"), "run_id", F.lit(-1).alias("change"))
    points = runs.select("resource_name", F.explode(F.when(lasting, F.array(start, end)).otherwise(F.array(start))).alias("point"))
    points = points.select("resource_name", "point.*").withColumn("day", utc_date(F.col("at")))
    days = points.groupBy("resource_name", "day").agg(F.sum("change").alias("change"))
    earlier_days = Window.partitionBy("resource_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("resource_name", "day", F.coalesce(F.sum("change").over(earlier_days), F.lit(0)).alias("carried"))
    earlier = Window.partitionBy("resource_name", "day").orderBy("at", "starts", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    points = points.withColumn("going", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    counted = points.filter(F.col("starts") == 1).join(days, ["resource_name", "day"])
    others = (F.col("carried") + F.col("going")).alias("others")
    return counted.select("run_id", "resource_name", F.col("at").alias("started"), others).filter("others > 0")


def concurrent_job_runs(spark: SparkSession, root: str) -> DataFrame:
    """Job runs that started while another run of the same job was going."""
    return overlapping_runs(run_state_timeline(spark, root).filter(F.col("source") == "job"))


def failures_per_resource_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per resource and UTC day: failed runs and summed function errors."""
    ev = unique_events(run_events(spark, root))
    failed_run = F.when(F.col("state").isin(*FAILED_STATES), F.col("run_id"))
    return ev.groupBy("resource_name", utc_date(F.col("event_time")).alias("event_date")).agg(
        F.count_distinct(failed_run).alias("failed_runs"),
        F.coalesce(F.sum(F.when(F.col("metric") == ERRORS_METRIC, F.col("metric_value"))), F.lit(0.0)).alias(
            "error_points"
        ),
        F.count(F.lit(1)).alias("events"),
    )


def evaluate_rules(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Period-by-period evaluation of enabled metric rules.

    Points are summed per rule and epoch-aligned period of ``period_s``. A
    period alarms when it and the ``evaluation_periods - 1`` periods right
    before it all breach. Consecutive breaching periods are found as islands:
    within one rule, ``period index - running count of breaching periods`` is
    constant exactly along a run of adjacent breaching periods, so the
    streak length is a row number within the island. Adds ``idx`` (period
    index) and ``period_s`` for later steps.
    """
    metric_rules = rules.filter(F.col("enabled") & F.col("metric").isNotNull()).select(
        "rule_id",
        F.col("source").alias("rule_source"),
        F.col("resource_name").alias("rule_resource"),
        F.col("metric").alias("rule_metric"),
        "period_s",
        "threshold",
        "evaluation_periods",
    )
    points = unique_events(events.filter(F.col("metric").isNotNull()))
    joined = points.join(
        metric_rules,
        (points["source"] == metric_rules["rule_source"])
        & (points["resource_name"] == metric_rules["rule_resource"])
        & (points["metric"] == metric_rules["rule_metric"]),
        "inner",
    )
    periods = joined.groupBy(
        "rule_id", "period_s", "threshold", "evaluation_periods", period_start(F.col("event_time"), F.col("period_s")).alias("period_start")
    ).agg(F.sum("metric_value").alias("value"))
    periods = periods.withColumn("breaching", F.coalesce(F.col("value") > F.col("threshold"), F.lit(False)))
    periods = periods.withColumn("idx", F.floor(F.unix_seconds("period_start") / F.col("period_s")))
    by_rule = Window.partitionBy("rule_id").orderBy("idx")
    periods = periods.withColumn(
        "island",
        F.col("idx") - F.sum(F.col("breaching").cast("long")).over(by_rule.rowsBetween(Window.unboundedPreceding, 0)),
    )
    streak = Window.partitionBy("rule_id", "island", "breaching").orderBy("idx")
    periods = periods.withColumn("streak", F.row_number().over(streak))
    return periods.withColumn("alarm", F.col("breaching") & (F.col("streak") >= F.col("evaluation_periods")))


def alarm_rule_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Every enabled metric alarm rule evaluated over the run-event metrics, period by period."""
    ev = evaluate_rules(run_events(spark, root), alarm_rules(spark, root))
    return ev.select("rule_id", "period_start", "value", "breaching", "alarm")


def state_changes(evaluated: DataFrame) -> DataFrame:
    """Transitions between OK and ALARM. Periods without points are OK, so an
    alarm ends at the period right after its last alarming one, unless that
    lies past the rule's last evaluated period."""
    by_rule = Window.partitionBy("rule_id").orderBy("idx")
    rows = evaluated.select(
        "rule_id",
        "idx",
        "period_s",
        "alarm",
        F.lag("idx").over(by_rule).alias("prev_idx"),
        F.lag("alarm").over(by_rule).alias("prev_alarm"),
        F.lead("idx").over(by_rule).alias("next_idx"),
        F.lead("alarm").over(by_rule).alias("next_alarm"),
        F.max("idx").over(Window.partitionBy("rule_id")).alias("last_idx"),
    ).filter("alarm")
    continues_from = F.coalesce((F.col("prev_idx") == F.col("idx") - 1) & F.col("prev_alarm"), F.lit(False))
    continues_to = F.coalesce((F.col("next_idx") == F.col("idx") + 1) & F.col("next_alarm"), F.lit(False))
    enter = rows.filter(~continues_from).select("rule_id", "idx", "period_s", F.lit("ALARM").alias("new_state"))
    leave = rows.filter(~continues_to & (F.col("idx") + 1 <= F.col("last_idx"))).select(
        "rule_id", (F.col("idx") + 1).alias("idx"), "period_s", F.lit("OK").alias("new_state")
    )
    changes = enter.unionByName(leave)
    return changes.select(
        "rule_id", F.timestamp_seconds(F.col("idx") * F.col("period_s")).alias("period_start"), "new_state"
    )


def alarm_state_changes(spark: SparkSession, root: str) -> DataFrame:
    """Alarm state transitions, which are what notifications are sent on."""
    return state_changes(evaluate_rules(run_events(spark, root), alarm_rules(spark, root)))


# DuckDB statement of the rows: Alerts of failed job runs matching an enabled rule, one per event.
JOB_ALERT_ROWS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM run_events WHERE source = 'job'),
r AS (SELECT * FROM alarm_rules WHERE enabled AND source = 'job')
SELECT DISTINCT ev.event_id, r.rule_id, ev.event_time,
       substr(ev.resource_name, 1, 60) || ' - ' || coalesce(ev.environment, r.environment) AS subject,
       'ALARM:' || chr(10) || ' ' || substr(ev.resource_name, 1, 60) || ' failed in '
         || coalesce(ev.environment, r.environment) || '!' AS message,
       r.topic
FROM ev JOIN r ON ev.resource_name = r.resource_name AND ev.state = r.match_state
"""


# DuckDB statement of the rows: Failed crawls of watched crawlers.
CRAWLER_ALERT_ROWS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM run_events WHERE source = 'crawler'),
r AS (SELECT * FROM alarm_rules WHERE enabled AND source = 'crawler')
SELECT DISTINCT ev.event_id, r.rule_id, ev.run_id, ev.resource_name, ev.event_time, ev.message, r.topic
FROM ev JOIN r ON ev.resource_name = r.resource_name AND ev.state = r.match_state
"""


# DuckDB statement of the rows: Minutes with errors reported by a function.
ERROR_MINUTES_SQL = """
WITH p AS (SELECT DISTINCT * FROM run_events WHERE source = 'function' AND metric = 'Errors')
SELECT resource_name, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
       sum(metric_value) AS errors
FROM p GROUP BY ALL HAVING sum(metric_value) > 0
"""


# DuckDB statement of the rows: Daily failure picture per resource.
DAILY_FAILURES_SQL = """
WITH ev AS (SELECT DISTINCT * FROM run_events)
SELECT resource_name, CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       count(DISTINCT run_id) FILTER (WHERE state IN ('FAILED', 'TIMEOUT', 'ERROR', 'Failed')) AS failed_runs,
       coalesce(sum(metric_value) FILTER (WHERE metric = 'Errors'), 0) AS error_points,
       count(*) AS events
FROM ev GROUP BY ALL
"""


# DuckDB statement of the rows: One row per job or crawler run from its state events.
RUN_TIMELINE_SQL = """
WITH ev AS (SELECT DISTINCT * FROM run_events WHERE run_id IS NOT NULL)
SELECT run_id, arg_max(resource_name, (event_time, event_id)) AS resource_name,
       arg_max(source, (event_time, event_id)) AS source,
       arg_max(environment, (event_time, event_id)) AS environment, min(event_time) AS started, max(event_time) AS ended,
       arg_max_null(state, (event_time, event_id)) AS final_state,
       coalesce(arg_max_null(state, (event_time, event_id))
                IN ('SUCCEEDED', 'FAILED', 'TIMEOUT', 'STOPPED', 'ERROR', 'Succeeded', 'Failed'), false) AS finished,
       epoch_us(max(event_time) - min(event_time)) / 1e6 AS duration_s,
       count(*) AS events
FROM ev GROUP BY run_id
"""
