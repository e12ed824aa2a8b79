"""Small tables that the tests of the text operators build."""

DOCS = "doc_id long, text string, lang string, fingerprint string"


def documents(spark, texts, langs=None):
    """Documents numbered from 0, with a column whose name the operators also use."""
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, lang, "other") for i, (t, lang) in enumerate(zip(texts, langs))], DOCS)


def words(rng, count, letters="etaoinshrdlu", size=6):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, size))) for _ in range(count))
