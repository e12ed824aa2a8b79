"""Benchmark passages, personal data and nearest vectors against brute force."""

import hashlib
import random
import re

import numpy as np

from quakelake.llm import personal_data
from quakelake.llm.decontamination import Item, contaminated, folded, without_benchmark
from quakelake.llm.nearest import learn_router, nearest, partitions_for
from tests.llm.helpers import documents, words


def fewest_edits(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        before, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (p != t)))
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(1)
    for _ in range(200):
        pattern = "".join(rng.choice("abc ") for _ in range(rng.randint(10, 90)))
        text = list(pattern)
        for _ in range(rng.randint(0, 12)):
            text[rng.randrange(len(text))] = rng.choice(["", "a", "xy"])
        text = "bca" + "".join(text) + "cab"
        item, expected = Item(pattern, 0.1), fewest_edits(pattern, text)
        found = item.best_end(text)[0]
        assert found == expected if expected <= item.budget else found > item.budget


def test_edited_passages_are_found(spark):
    rng = random.Random(2)
    item, other = words(rng, 40), words(rng, 40)
    edited = item[:30] + "zz" + item[31:90] + item[93:]
    texts = [f"x {item.upper()} y", f"{words(rng, 500)}\n {edited}", words(rng, 300), None, "", item[: len(item) // 2]]
    benchmark = spark.createDataFrame([(5, item), (6, other), (7, None), (8, "  "), (5, item)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in contaminated(spark, documents(spark, texts), benchmark).collect()}
    assert found == {(0, 5): 0, (1, 5): fewest_edits(item, folded(edited))}
    assert contaminated(spark, documents(spark, texts), benchmark.limit(0)).count() == 0


# All identifiers below are made up.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def accepted(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    return {"card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}.get(kind, True)


def plain_digest(text):
    spans = [
        (m.start(), k, f"{kind}:{m.start()}:{m.end()}")
        for k, (kind, pattern) in enumerate(PLAIN.items())
        for m in re.finditer(pattern, text or "")
        if accepted(kind, m.group())
    ]
    return hashlib.sha256(",".join(s[2] for s in sorted(spans)).encode()).hexdigest()


def test_exact_spans(spark, tmp_path):
    rng = random.Random(3)
    alphabet = ["a", "b.", "@", "9", "42", ".", "-", "_", "+", " ", "(", "é", "😀", "255.", "4111 1111 1111 1111", "x@y.zz", "+1 555 010 9999"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "9" * 50_000, "a" * 50_000 + "@b.c", "1." * 20_000, "a@b" + ".c" * 20_000]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r["base_sha256"] for r in personal_data.personal_data_report(spark, str(tmp_path)).collect()}
    assert found == {i: plain_digest(text) for i, text in enumerate(texts)}


def test_context_discovers_and_redaction_hides(spark):
    rng = random.Random(4)
    texts = [f"{words(rng, 5)} call me at +1 (555) 010-{k:04d} {words(rng, 3)}" for k in range(1000, 1040)]
    texts += ["please call me at (555) 010-9876 now", "part number is (555) 010-4321 here", None]
    redacted = {r["doc_id"]: r["text"] for r in personal_data.redact(spark, documents(spark, texts)).collect()}
    assert redacted[40] == "please call me at [PHONE] now"
    assert redacted[41] == texts[41] and redacted[42] is None
    assert all("[PHONE]" in redacted[k] and "010-" not in redacted[k] for k in range(40))


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(120, 8)).round(3)
    vectors[50:70] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] + [1.0] * 7)]
    table = spark.createDataFrame(rows + odd + rows[:2], "vec_id long, embedding array<float>")
    found = nearest(spark, table, table.where("vec_id % 10 = 0"), 4).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    kept = vectors.astype(np.float32).astype(float)
    unit = kept / np.linalg.norm(kept, axis=1, keepdims=True)
    for query in range(0, 120, 10):
        near = (unit @ unit[query]).round(12)
        assert got.pop(query) == [i for i in np.lexsort((np.arange(120), -near)) if i != query][:4]
    assert not got
    assert nearest(spark, table.limit(0), table).count() == 0


def test_few_partitions_hold_the_nearest_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(30, 16))[rng.integers(0, 30, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    parts = partitions_for(3000, 3000)
    assert partitions_for(50, 50) < parts < partitions_for(10**6, 8000)
    router = learn_router(vectors, parts)
    assert np.bincount(router.home(unit), minlength=parts).max() < 3000 / 4
    assert np.mean([len(visited) for visited in router.visits(unit)]) < parts / 2

    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest(spark, table, table.where("vec_id % 20 = 0")).collect()
    near = unit[::20] @ unit.T
    near[np.arange(150), np.arange(0, 3000, 20)] = -1
    best = {(20 * query, int(i)) for query, row in enumerate(near) for i in np.argsort(-row)[:5]}
    assert len(found) == len(best) and len(best & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(best)
    assert all(abs(r["score"] - near[r["query_id"] // 20, r["vec_id"]]) < 1e-12 for r in found)


def test_items_do_not_match_inside_words(spark):
    texts = ["yesterday it rained", "he said yes, twice", "YES", "eyes", "no", "internationally known", "an international one"]
    items = spark.createDataFrame([(1, "yes"), (2, "International")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(spark, documents(spark, texts), items).collect()}
    assert found == {(1, 1), (2, 1), (6, 2)}
    kept = without_benchmark(spark, documents(spark, texts), items)
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()] == [0, 3, 4, 5]
