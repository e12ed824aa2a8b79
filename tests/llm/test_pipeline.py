"""Documents keep their identity through all stages, whatever their ids. All texts are made up."""

import random
from collections import Counter, defaultdict

import numpy as np

import corpus_pipeline
from tests.llm.helpers import words

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_rows_with_odd_ids_pass_all_stages(spark, tmp_path):
    rng = random.Random(11)
    item = words(rng, 30)
    big = 2**60 + 1
    kept = {i: [words(rng, 80)] for i in range(40)} | {None: [words(rng, 90), words(rng, 5000)], big: [words(rng, 70), words(rng, 60)]}
    texts = [(i, text) for i, own in kept.items() for text in own]
    gone = [(big, f"{words(rng, 20)} {item} {words(rng, 20)}"), (None, f"{words(rng, 9)} {item}"), (None, None), (7, "12 34 !"), (50, kept[3][0])]
    mail = (None, f"{words(rng, 40)} someone@example.org {words(rng, 40)}")
    rows = [(i, t, None if n % 3 else "en", "made up", 0) for n, (i, t) in enumerate([*texts, *gone, mail])]
    rng.shuffle(rows)
    root = str(tmp_path)
    spark.createDataFrame(rows, DOCS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")

    docs, seen = spark.read.parquet(f"{root}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(spark, stage(spark, docs, root), "pipeline-test")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen = [(row.doc_id, row.text) for row in docs.collect()]
    clean = (None, mail[1].replace("someone@example.org", "[EMAIL]"))
    assert Counter(seen) == Counter([*texts, clean])
    assert {row.lang for row in docs.collect()} == {"en"}

    packed = corpus_pipeline.run(spark, root).collect()
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(i for i, _ in seen)
    by_sequence = defaultdict(list)
    for row in packed:
        assert len(np.frombuffer(row.ids, "<u4")) == row.length
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for places in by_sequence.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048
