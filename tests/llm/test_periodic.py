import random

from quakelake.llm.periodic import all_runs, collapse, periodic_runs, run_report, runs
from tests.llm.helpers import documents


def plain_runs(words, least_words=6, least_periods=4):
    """Every stretch with period q that no neighbour extends, smallest period only, by trying all q."""
    found, size = set(), len(words)
    for q in range(1, size // least_periods + 1):
        i = 0
        while i + q < size:
            j = i
            while j + q < size and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            if j > i and length >= max(least_words, least_periods * q):
                smaller = any(all(words[k] == words[k + p] for k in range(i, i + length - p)) for p in range(1, q))
                if not smaller:
                    found.add((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts(rng):
    """Random words over small vocabularies, with repeated stretches, some nested, at random places."""
    for _ in range(1500):
        words = [rng.choice("abcdefgh"[: rng.randint(1, 8)]).encode() for _ in range(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            root = [rng.choice("abcxyz").encode() for _ in range(rng.randint(1, 5))] * rng.randint(1, 7)
            at = rng.randint(0, len(words))
            words[at:at] = root[: rng.randint(1, len(root))] * rng.choice([1, 1, 1, 4])
        yield words


def test_runs_are_those_of_a_plain_search():
    for words in made_up_texts(random.Random(3)):
        expected = plain_runs(words)
        numbers = {w: i for i, w in enumerate(sorted(set(words)))}
        assert list(map(tuple, runs(words).tolist())) == expected, words
        assert list(map(tuple, all_runs([numbers[w] for w in words]).tolist())) == expected, words
        dropped = {i for start, length, q in expected for i in range(start + q, start + length)}
        assert collapse(words, runs(words)) == [w for i, w in enumerate(words) if i not in dropped]


def test_fewer_periods_can_be_asked_for():
    for words in made_up_texts(random.Random(4)):
        assert list(map(tuple, runs(words, 2, 2).tolist())) == plain_runs(words, 2, 2), words


def test_texts_of_any_kind_have_a_result(spark):
    long = " ".join(map(str, range(50_000))) + " and so on" * 20_000
    texts = [None, "", " \n", "na na na na na na\tna", "no repeats here", long, long]
    rows = periodic_runs(spark, documents(spark, texts)).orderBy("doc_id").collect()
    assert [[tuple(r) for r in row.runs] for row in rows] == [[], [], [], [(0, 7, 1)], []] + 2 * [[(50_000, 60_000, 3)]]
    assert [row.collapsed for row in rows[:5]] == ["", "", "", "na", "no repeats here"]
    assert rows[5].collapsed.endswith("49999 and so on")
    report = run_report(periodic_runs(spark, documents(spark, texts))).orderBy("doc_id").collect()
    assert [tuple(row)[1:6] for row in report[2:5]] == [(0, None, None, None, None), (1, 0, 7, 1, 7000), (0, None, None, None, None)]
    assert periodic_runs(spark, documents(spark, ["x"]).where("false")).count() == 0
