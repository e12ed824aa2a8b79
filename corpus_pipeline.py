"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, root) that works on all documents
the stage before it kept. Between stages the documents are written to shared
storage, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.llm import decontamination, language_id, packing, personal_data, simhash
from quakelake.llm.storage import stored
from quakelake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents whose language cannot be told, those without any letter, and fills in a missing ``lang``.

    Without any labelled document there is no language to learn, and all texts with a letter stay.
    """
    model = language_id.train(spark, docs)
    if not model.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    judged = language_id.identify(spark, docs, model, carry=docs.columns)
    known = judged.where(judged["lang_pred"] != language_id.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of every group of near duplicates."""
    return simhash.keep_one_of_each(spark, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a benchmark item, exactly or with a few edits."""
    return decontamination.without_benchmark(spark, docs, read_table(spark, root, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data by marks that name its kind."""
    return personal_data.redact(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenizes the documents and packs them into sequences, token ids included.

    Pieces are packed by their lengths alone; the ids join them afterwards, so
    no task holds the ids of a whole group. Each piece gets a number of its own
    for that, as documents may lack a doc_id or share one.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    pieces = packing.token_pieces(spark, docs, tokenizer, with_ids=True)
    pieces = stored(spark, pieces.withColumn("number", F.monotonically_increasing_id()), "corpus")
    places = packing.pack(spark, pieces.select(F.col("number").alias("doc_id"), "piece", "length"))
    places = places.select(F.col("doc_id").alias("number"), "sequence_id", "offset")
    return pieces.join(places, "number").drop("number")


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of the documents stored under ``root``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(spark, stage(spark, docs, root), "corpus")
    return docs
