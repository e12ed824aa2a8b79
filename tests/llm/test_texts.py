"""Language, toxicity and language-model scores on small corpora that the tests build."""

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa

from corpus_pipeline import keep_known_languages
from quakelake.llm import language_id, pitman_yor, toxicity
from quakelake.session import checkpoint_root
from tests.llm.helpers import documents, words

ALPHABETS = {"aa": "etaoinsh", "bb": "kupmazye", "cc": "qwéřtžíç"}


def labelled(rng, count):
    langs = [list(ALPHABETS)[k % 3] for k in range(count)]
    return [words(rng, 40, ALPHABETS[lang]) for lang in langs], langs


def test_languages_are_told_apart_on_new_texts(spark):
    rng = random.Random(1)
    model = language_id.train(spark, documents(spark, *labelled(rng, 150)))
    texts, langs = labelled(rng, 60)
    odd = [None, "", "12 %% 34", "tea " * 100_000]
    rows = language_id.identify(spark, documents(spark, texts + odd), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == langs + ["und"] * 3 + ["aa"]
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_codewords_differ_and_repeat_no_split():
    for count in (2, 3, 4, 5, 12, 40):
        code = language_id.codewords(count)
        assert len({tuple(row) for row in code}) == count
        assert len({tuple(column * column[0]) for column in code.T}) == code.shape[1]


def test_no_labels_leave_every_language_open(spark):
    docs = documents(spark, ["some text", None])
    model = language_id.train(spark, docs)
    assert {r["lang_pred"] for r in language_id.identify(spark, docs, model).collect()} == {"und"}


def test_a_corpus_without_labels_keeps_its_texts(spark):
    docs = documents(spark, ["some text", None, "12 %%", "", "příliš"])
    assert [r["doc_id"] for r in keep_known_languages(spark, docs, "").orderBy("doc_id").collect()] == [0, 4]


def test_toxic_texts_are_found_when_disguised(spark):
    # Made-up insults stand in for a real lexicon.
    rng = random.Random(2)
    texts = [words(rng, 60) + (" you grobian " if k % 4 == 0 else " ") + words(rng, 20) for k in range(200)]
    docs = documents(spark, texts)
    lexicon = toxicity.learn(spark, docs.selectExpr("doc_id", "text", "int(doc_id % 4 = 0) toxic"))
    tried = [words(rng, 60), "what a GR0B1AN " + words(rng, 40), "grоbian " + words(rng, 40), None, "", "77 !!"]
    scores = [r["score"] for r in toxicity.score_texts(spark, documents(spark, tried), lexicon).orderBy("doc_id").collect()]
    assert [s >= 0.5 for s in scores] == [False, True, True, False, False, False]


def test_neighbours_can_make_an_entry_harmless(spark):
    # "grobian" is an insult except in the made-up title "doctor grobian".
    rng = random.Random(3)
    marks = ["you grobian", "doctor grobian", "", ""]
    docs = documents(spark, [f"{words(rng, 30)} {marks[k % 4]} {words(rng, 30)}" for k in range(400)])
    toxicity_of = docs.selectExpr("doc_id", "text", "int(doc_id % 4 = 0) toxic")
    lexicon = toxicity.Lexicon({" grobian ": 3.0}, {"doctor grobian"}, np.array([5.0, 0.0]), -2.0)
    scores = {r["doc_id"] % 4: r["score"] for r in toxicity.score_texts(spark, toxicity_of, lexicon).collect()}
    assert scores[0] > 0.5 > scores[1] == scores[2]


def test_model_probabilities_and_base_scores(spark):
    rng = random.Random(4)
    vocabulary = [words(rng, 1, size=4) + str(k) for k in range(60)]
    texts = [" ".join(vocabulary[min(59, int(rng.expovariate(0.1)))] for _ in range(80)) for _ in range(60)]
    texts += [None, "", "Never SEEN\x0bwords"]
    docs = documents(spark, texts)
    model = pitman_yor.train(spark, docs.where("doc_id < 50"))
    tokens = [(t or "").encode().lower().split() + [b""] for t in texts]
    counts = Counter(w for t in tokens[:50] for w in t)
    total = sum(counts.values())
    for row in pitman_yor.score(spark, docs, model).collect():
        own = tokens[row["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (row["n_tokens"], row["n_known"]) == (len(own), sum(counts[w] > 0 for w in own))
        assert math.isclose(row["base_score"], base, abs_tol=1e-9) and row["score"] < 0
    # Texts known of beforehand get the same scores, and teach nothing.
    informed = pitman_yor.train(spark, docs.where("doc_id < 50"), expected=docs.where("doc_id >= 50"))
    assert informed.train_tokens == total and informed.known_words == len(counts)
    quick, slow = ({r["doc_id"]: tuple(r)[1:] for r in pitman_yor.score(spark, docs, informed, known).collect()} for known in (True, False))
    assert quick.keys() == slow.keys() == set(range(len(texts)))
    assert all(math.isclose(a, b, abs_tol=1e-9) for key in quick for a, b in zip(quick[key], slow[key]))
    # After any context, all known words and the unknown one add up to one.
    known = sorted(counts)
    for context in (b"unmet0", b"", vocabulary[0].encode(), vocabulary[40].encode()):
        asked = spark.createDataFrame([(w, context) for w in [*known, b"unmet"]], "word binary, context binary")
        found = model.scores(asked).collect()
        assert len(found) == len(known) + 1 and sum(r["known"] for r in found) == len(known)
        assert math.isclose(sum(10 ** r["score"] for r in found), 1, abs_tol=1e-4)


def test_rare_words_are_contexts_of_their_own(spark):
    # "amber" and "cover" end alike; each is one of 2,000 words and always has the same follower.
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(2000)}r" for _ in range(200)) for _ in range(60)]
    texts = [f"{t} amber north {t} cover south" if k % 6 == 0 else t for k, t in enumerate(texts)]
    model = pitman_yor.train(spark, documents(spark, texts))
    asked = [(w, c) for c in (b"amber", b"cover") for w in (b"north", b"south")]
    rows = model.scores(spark.createDataFrame(asked, "word binary, context binary")).collect()
    likely = {(bytes(r["context"]), bytes(r["word"])): 10 ** r["score"] for r in rows}
    assert likely[b"amber", b"north"] > 0.3 > 0.05 > likely[b"amber", b"south"]
    assert likely[b"cover", b"south"] > 0.3 > 0.05 > likely[b"cover", b"north"]


def test_a_model_takes_less_room_than_two_copies_of_its_texts(spark):
    # Nearly all pairs of words are met once, as in a large corpus.
    rng = random.Random(6)
    vocabulary = [words(rng, 1, size=5) + str(k) for k in range(5000)]
    texts = [" ".join(rng.choices(vocabulary, k=1000)) for _ in range(200)]
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.rglob("*.parquet"))
    pitman_yor.train(spark, documents(spark, texts))
    stored = sum(path.stat().st_size for path in set(root.rglob("*.parquet")) - before if path.is_file())
    assert 0 < stored < 2 * sum(map(len, texts))


def test_scores_return_from_many_blocks_in_few_rows(spark, monkeypatch):
    monkeypatch.setattr(pitman_yor, "_BLOCK", 20_000)
    rng = random.Random(7)
    vocabulary = [words(rng, 1, size=5) + str(k) for k in range(500)]
    texts = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(600)] + [None, ""]
    docs = documents(spark, texts).coalesce(1)
    model = pitman_yor.train(spark, docs)
    assert model.blocks > 9
    # A row for each block and part, not for each text in it.
    assert model.block_sums().count() <= model.blocks * model.texts.count() < len(texts) / 9
    quick, slow = ({r["doc_id"]: tuple(r)[1:] for r in pitman_yor.score(spark, docs, model, known).collect()} for known in (True, False))
    assert quick.keys() == slow.keys() == set(range(len(texts)))
    assert all(math.isclose(a, b, abs_tol=1e-9) for key in quick for a, b in zip(quick[key], slow[key]))


def test_texts_are_split_as_bytes_are():
    # Made up for the test: controls, wide spaces and letters that only some rules count as space or as upper case.
    rng = random.Random(8)
    texts = [None, "", " \n", "One", *("".join(rng.choices(" \t\n\x0b\x0c\r\x1c\x00\x85\xa0aBÉ", k=rng.randrange(15))) for _ in range(2000))]
    found = pitman_yor.split_words(pa.array(texts)).to_pylist()
    assert [[w.encode() for w in ws] for ws in found] == [pitman_yor.tokens(t)[:-1] for t in texts]


def test_context_counts_are_whole_however_the_table_is_split(spark):
    # "often" has its share of the corpus from one text; in the others it is rare.
    texts = ["often x " * 60] + [f"often {'y ' * 400}"] * 7
    docs = documents(spark, texts).repartition(8, "doc_id")
    counts = Counter(w for t in texts for w in t.encode().split())
    rows = pitman_yor.train(spark, docs).contexts.collect()
    assert {bytes(r["context"]): r["all_customers"] for r in rows} == counts
