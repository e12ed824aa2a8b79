import hashlib
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quakelake.llm.subwords import VOCABULARY_FILE, Subwords, decode, encode, encoded_documents, joined, surfaces
from tests.llm.helpers import documents


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def test_ids_and_texts_are_those_of_the_library(vocabulary):
    judge, ours, rng = SentencePieceProcessor(model_file=vocabulary), Subwords(vocabulary), random.Random(7)
    pieces = [judge.id_to_piece(i).replace("▁", " ") for i in range(259, judge.vocab_size())]
    # Strings made up to hit ties, spaces, rare characters and text that looks like special tokens.
    odd = ["", " ", "   x", "a\n\n\tb", "▁", "a▁b", "<s> </s> <0x41>", "\x00", "①ﬁ", "é", " " * 47, "\U0001f600\U0001f600"]
    letters = ["aeinrst ", "ab", " =-*/", "0123456789.", "éü中日 "]
    odd += ["".join(rng.choice(rng.choice(letters)) for _ in range(rng.randint(1, 40))) for _ in range(3000)]
    odd += ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 6))) for _ in range(3000)]
    for text in odd:
        ids = list(memoryview(ours.encode(text)).cast("i"))
        assert ids == judge.encode(text), text
    ids = [None, *map(judge.encode, odd)]
    texts = joined(pa.array(ids, pa.list_(pa.int32())).slice(1), surfaces(vocabulary))
    assert texts.to_pylist() == [judge.decode(own) for own in ids[1:]]
    broken = pa.array([None, [3 + 0xE2, 300], [0, 1, 2]], pa.list_(pa.int32()))
    assert joined(broken, surfaces(vocabulary)).to_pylist() == ["", judge.decode([3 + 0xE2, 300]), "⁇ "]


def test_rows_of_any_kind_are_encoded_and_decoded(spark, vocabulary):
    texts = [None, "", "The same text.", "The same text.", "wide  gaps \n and lines " * 3000]
    docs = documents(spark, texts).withColumn("ids", F.lit("other"))
    found = decode(spark, encode(spark, docs, vocabulary), vocabulary).orderBy("doc_id").collect()
    assert [row.text for row in found] == [text or "" for text in texts]
    assert found[0].ids == found[1].ids == []
    assert encode(spark, docs.where("false"), vocabulary).count() == 0


def test_digests_of_stored_documents(spark, odd, vocabulary):
    judge = SentencePieceProcessor(model_file=vocabulary)
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for row in encoded_documents(spark, odd).collect():
        ids = judge.encode(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(judge.decode(ids).encode()).hexdigest()
