"""Personal data in texts: exact patterns, then identifiers found by the company they keep.

Four kinds are matched exactly: e-mail addresses, IPv4 addresses, payment
cards and international phone numbers. These matches are the seeds of a
bootstrap: the words before a seed and its shape make a lexical pattern.
Patterns and the number-like strings they precede form a graph, scored in
turns: a pattern by the share of known identifiers among its strings, a string
by the patterns it appears in. Strings that score high are reported as further
identifiers, such as a phone number without its country code.

Everything runs as DataFrame expressions. Offsets count code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakelake.llm.storage import stored
from quakelake.sources.tables import read_table

# In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")

# Each pattern finds the same matches as its plain form, in time that grows with the text: a match
# starts where a run of its characters starts or where the last match ended, and loops never step back.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A character that every match of the kind holds: texts without it are not searched.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

# Number-like strings of seven digits or more that may turn out to be identifiers.
CANDIDATE = r"(?<![A-Za-z0-9])\(?[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+(?![A-Za-z0-9])"

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Characters before a match in which its two context words are looked for.
CONTEXT_CHARS = 60
# Turns of scoring, doubt added to each pattern's count, least known seeds of a pattern, score to report.
TURNS = 3
DOUBT = 1.0
LEAST_SEEDS = 3
CONFIDENT = 0.8


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    count = F.length(digits)
    card = (count >= 12) & (count <= 19) & F.call_function("luhn_check", digits)
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
        .when(kind == "card", card)
        .when(kind == "phone", (count >= 9) & (count <= 15))
        .otherwise(True)
    )


def _matches(kind: str, pattern: str, needs: str) -> Column:
    """Every match in column text, with the length and the end of the gap before it."""
    text = F.col("text")
    # The gaps between matches and the matches themselves add up to the text, which gives offsets.
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(values.alias("value"), F.split(text, pattern, -1).alias("gap"))
    found = F.transform(
        pairs,
        lambda pair, k: F.struct(
            F.lit(kind).alias("kind"),
            k.alias("k"),
            F.length(pair["gap"]).alias("gap"),
            F.substring(pair["gap"], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
            pair["value"].alias("value"),
        ),
    )
    found = F.filter(found, lambda match: match["value"].isNotNull())
    return F.when(F.contains(text, F.lit(needs)) & text.rlike("[0-9@]"), found)


def _located(docs: DataFrame) -> DataFrame:
    """One row for each match of any pattern; kind is null for matches that fail their check, and
    for the one row of a text without matches."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.monotonically_increasing_id())
    empty = F.array().cast("array<struct<kind:string,k:int,gap:int,before:string,value:string>>")
    patterns = [(kind, PATTERNS[kind], NEEDS[kind]) for kind in KINDS] + [("candidate", CANDIDATE, "")]
    matches = F.concat(*[F.coalesce(_matches(*pattern), empty) for pattern in patterns])
    rows = texts.select("row", "doc_id", F.xxhash64("text").alias("text_hash"), F.explode_outer(matches).alias("m"))
    rows = rows.select("row", "doc_id", "text_hash", "m.*")
    so_far = Window.partitionBy("row", "kind").orderBy("k")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    return (
        rows.withColumn("end", end)
        .withColumn("start", F.col("end") - F.length("value"))
        .withColumn("kind", F.when(_valid(F.col("kind"), F.col("value")), F.col("kind")))
        .drop("k", "gap")
    )


def _patterned(found: DataFrame) -> DataFrame:
    """Adds the lexical pattern of each match: its two words before, and its shape without a country code."""
    context = F.regexp_extract(F.lower("before"), r"(\S+\s+\S+)\s*$", 1)
    shape = F.regexp_replace(F.regexp_replace(F.col("value"), r"^\+[0-9]+[\x20.-]*", ""), "[0-9]+", "0")
    shape = F.regexp_replace(shape, r"\p{L}+", "a")
    return found.withColumn("pattern", F.when(context != "", F.concat_ws("\n", F.regexp_replace(context, "[0-9]", "0"), shape)))


def _free_candidates(found: DataFrame) -> DataFrame:
    """Takes the kind from candidates that overlap an exact match of the same text."""
    in_order = Window.partitionBy("row").orderBy("start", "end")
    exact = F.col("kind") != "candidate"
    before = F.max(F.when(exact, F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(exact, F.col("start"))).over(in_order.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    return found.withColumn("free", free).withColumn("kind", F.when(exact | F.col("free"), F.col("kind"))).drop("free")


def score_strings(spark: SparkSession, graph: DataFrame, turns: int = TURNS) -> DataFrame:
    """(value, found_kind, score) of the candidates that share a pattern with known identifiers.

    ``graph`` has distinct (pattern, value, kind); kind is ``candidate`` where
    it is not known. Each turn scores every pattern by the summed scores of its
    strings over their number plus ``DOUBT``, then every candidate by the
    chance that at least one of its patterns is right.
    """
    seeds = graph.where("kind != 'candidate'").select("value", F.col("kind").alias("found_kind")).distinct()
    seeds = seeds.withColumn("score", F.lit(1.0))
    sizes = graph.groupBy("pattern").agg(F.count_distinct("value").alias("strings"))
    links = graph.select("pattern", "value").distinct()
    candidates = graph.where("kind = 'candidate'").select("pattern", "value")
    scores = None
    for _ in range(turns):
        known = seeds if scores is None else seeds.unionByName(scores)
        weight = links.join(known, "value").groupBy("pattern", "found_kind").agg(
            F.sum("score").alias("weight"), F.count("*").alias("known")
        )
        rules = weight.where(F.col("known") >= LEAST_SEEDS).join(sizes, "pattern")
        rules = rules.select("pattern", "found_kind", (F.col("weight") / (F.col("strings") + DOUBT)).alias("trust"))
        miss = F.sum(F.log1p(-F.least("trust", F.lit(0.999999))))
        scored = candidates.join(rules, "pattern").groupBy("value", "found_kind").agg((1 - F.exp(miss)).alias("score"))
        scores = stored(spark, scored, "personal-data")
    return scores


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row for each span of personal data: row, doc_id, text_hash, kind, start, end, value, exact.

    Rows whose kind is null stand for strings that were looked at and texts
    without any, so that every text has a row; a null text counts as empty.
    ``row`` tells repeated rows apart. ``exact`` is false for spans that
    the bootstrap discovered. An empty table gives no rows.
    """
    found = stored(spark, _patterned(_free_candidates(_located(docs))), "personal-data")
    graph = found.where("pattern is not null and kind is not null").select("pattern", "value", "kind").distinct()
    scores = score_strings(spark, graph).where(F.col("score") >= CONFIDENT)
    best = scores.groupBy("value").agg(F.max_by("found_kind", F.struct("score", "found_kind")).alias("found_kind"))
    spans = found.join(best, (found["value"] == best["value"]) & (found["kind"] == "candidate"), "left")
    unproven = F.col("kind").eqNullSafe("candidate") & F.col("found_kind").isNull()
    kind = F.when(F.col("kind") == "candidate", F.col("found_kind")).otherwise(F.col("kind"))
    return spans.select(
        "row",
        "doc_id",
        "text_hash",
        F.when(~unproven, kind).alias("kind"),
        F.when(~unproven, F.col("start")).alias("start"),
        F.when(~unproven, F.col("end")).alias("end"),
        F.when(~unproven, found["value"]).alias("value"),
        (F.col("kind") != "candidate").alias("exact"),
    )


def redact(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets, such as ``[EMAIL]``.

    All columns and rows are kept. Overlapping spans give one mark for the
    first and one for what the next adds. Texts without spans stay as they are.
    """
    spans = find_personal_data(spark, docs).where("kind is not null")
    spans = spans.select("doc_id", "text_hash", "kind", "start", "end").distinct()
    earlier = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end", "kind")
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("done", F.coalesce(F.max("end").over(earlier), F.lit(0))).where("end > done")
    part = F.struct("start", "end", "kind", "done")
    by_text = spans.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(part)).alias("marks"))
    by_text = by_text.select(F.col("doc_id").alias("marked_id"), "text_hash", "marks")

    text, marks = docs["text"], F.col("marks")

    def mark(m: Column) -> Column:
        kept = F.substring(text, (m["done"] + 1).cast("int"), F.greatest(m["start"] - m["done"], F.lit(0)).cast("int"))
        return F.concat(kept, F.lit("["), F.upper(m["kind"]), F.lit("]"))

    rest = F.substring(text, (F.array_max(F.transform(marks, lambda m: m["end"])) + 1).cast("int"), F.length(text))
    cleaned = F.when(marks.isNotNull(), F.concat(F.array_join(F.transform(marks, mark), ""), rest)).otherwise(text)
    same = docs["doc_id"].eqNullSafe(by_text["marked_id"]) & (F.xxhash64(text) == by_text["text_hash"])
    columns = [cleaned.alias("text") if name == "text" else docs[name] for name in docs.columns]
    return docs.join(by_text, same, "left").select(*columns)


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: exact matches by kind, a checksum of their places, and all spans found."""
    spans = find_personal_data(spark, read_table(spark, root, "documents"))
    place = F.concat_ws(":", "kind", "start", "end")
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    entry = F.when(F.col("kind").isNotNull(), F.struct("start", order.alias("order"), "end", place.alias("place"), "exact"))
    lists = spans.groupBy("row", "doc_id").agg(
        *[F.count_if(F.col("exact") & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in KINDS],
        F.sort_array(F.collect_list(entry)).alias("all"),
    )

    def joined(entries: Column) -> Column:
        return F.array_join(F.transform(entries, lambda e: e["place"]), ",")

    exact = joined(F.filter("all", lambda e: e["exact"]))
    digest = F.sha2(exact.cast("binary"), 256)
    return lists.select(
        "doc_id", *[f"n_{kind}" for kind in KINDS], digest.alias("base_sha256"), joined(F.col("all")).alias("spans")
    )
