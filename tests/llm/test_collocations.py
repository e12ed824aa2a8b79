import random
import re
from collections import Counter, defaultdict

from quakelake.llm.collocations import collocations, document_collocations
from tests.llm.helpers import documents


def plain_phrases(rows, wanted, least=10):
    """Counts every phrase and ranks all candidates."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(zip(*(words[i:] for i in range(k))))
    out = []
    for lang, f in counts.items():
        absorbed = set()
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= least:
                absorbed |= {part for part in (phrase[:2], phrase[1:]) if 100 * a >= 50 * f[part]}
        ranked = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and phrase not in absorbed:
                cuts = [(1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                ranked.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:wanted], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def results(df):
    return sorted(tuple(row) for row in df.collect())


def test_phrases_are_those_of_a_plain_count(spark):
    rng = random.Random(5)
    names = ["New York City", "New York", "the new deal", "Ünder Çover", "a b c", "x y"]
    texts, langs = [None, "", " . ,"], [None, "en", "en"]
    for i in range(400):
        words = [rng.choice(["the", "a", "of", "city", "new", "b", f"w{rng.randint(0, 60)}"]) for _ in range(40)]
        for _ in range(4):
            words.insert(rng.randint(0, len(words)), rng.choice(names[i % 3 :]))
        texts.append("".join(w + rng.choice([" ", " ", " ", "\t", ", ", ".", "\n"]) for w in words))
        langs.append(rng.choice(["en", "de", None, "und"]))
    docs = documents(spark, texts, langs)
    # A small number of phrases needs several rounds of growth; a large one takes all there are.
    for wanted in (1, 7, 40, 5000):
        assert results(collocations(spark, docs, wanted)) == plain_phrases(zip(langs, texts), wanted), wanted
    assert collocations(spark, docs.where("false")).count() == 0


def test_phrases_of_stored_documents(spark, sf001):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert results(document_collocations(spark, sf001)) == plain_phrases(rows, 2000)
