"""Archives, page texts, packed sequences and the pipeline, from start to end."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from quakelake.llm import packing, warc
from quakelake.llm.html_text import visible_text
from tests.llm.helpers import documents, words


def test_archives_round_trip(spark, tmp_path):
    rng = random.Random(1)
    big, small = "<p>" + words(rng, 400) + "\r\n\r\nWARC/1.1\r\né", "<p>short"
    payloads = [big, small, big, None, "", small, big + "!"]
    pages = [(i, f"http://example.com/{i} x\n", p) for i, p in enumerate(payloads)]
    records = warc.resolve_revisits(spark.createDataFrame(pages, "record_id long, uri string, payload string"))
    warc.write_archives(records, f"{tmp_path}/archives")
    read = {r["record_id"]: r for r in warc.read_archives(spark, f"{tmp_path}/archives").collect()}
    assert {i: r["refers_to"] for i, r in read.items()} == {0: 2, 1: None, 2: None, 3: None, 4: None, 5: None, 6: None}
    for i, payload in enumerate(payloads):
        assert read[i]["payload"] == (None if i == 0 else (payload or "").encode())


def test_layout_of_pages():
    page = """<html><head><title>no</title><style>p{}</style></head><body><p>One <b>two<p>three<br>four
      <ul><li>a<li>b<ol><li>c<li>d</ol></ul><div hidden>no</div><p style="display: none">no</p>
      <table><tr><th>name<th>n<tr><td>long name<td>1</table><pre>x
  y</pre><script>no()</script><details><summary>more</summary>no</details>end"""
    expected = """One two

three
four

- a
- b
  1. c
  2. d

name       n
long name  1

x
  y

more
end"""
    assert visible_text(page) == expected
    assert visible_text(None) == visible_text("") == visible_text("<!-- x -->") == ""
    assert visible_text("<div>" * 5000 + "deep" + "</p></td>" * 3) == "deep"


def test_cells_that_span_columns_and_rows():
    page = """<table><caption>Sizes</caption><tr><th rowspan=2>kind<th colspan=2>size in metres<th>n
      <tr><td>wide<td>high<td>1<tbody><tr><td rowspan=0>tree<td>2<td>30<tr><td>3<td>4<td>5<tbody><tr><td colspan=100>all of it</table>"""
    expected = """Sizes
kind  size in metres  n
      wide  high      1
tree  2     30
      3     4         5
all of it"""
    assert visible_text(page) == expected
    assert visible_text("<table><tr><td>a<td colspan=x>b<td rowspan=-1>c<tr><td colspan=0>d<td>e</table>") == "a  b  c\nd  e"
    assert visible_text("<table><tr><td><td>b<tr><td>a</table>") == "   b\na"


def test_the_last_and_strongest_style_decides():
    assert visible_text("<p style='display:none;display:block'>a<p style='display:block;display:none'>b") == "a"
    assert visible_text("<style>.x{display:block!important}</style><p class=x style='display:none'>a") == "a"
    assert visible_text("<style>p{display:none!important}</style><p style='display:block'>a</p>b") == "b"
    assert visible_text("<style>.x{display:flex}</style><div hidden class=x>a</div><div hidden>b</div>") == "a"
    nested = "<div style='visibility:hidden'>a<div>b<b style='visibility:visible'>c <i>d</i></b> e</div></div>f"
    assert visible_text(nested) == "c d\nf"
    assert visible_text("<div style='display:none'>a<p style='display:block;visibility:visible'>b</div>c") == "c"


def test_a_head_left_open_hides_no_text():
    assert visible_text("<head><title>no</title>\n<meta name=a>plain <b>bold</b><p>block") == "plain bold\n\nblock"
    assert visible_text("<head><style>p{}</style> <a href=x>link</a> text<div>block</div>") == "link text\nblock"


def test_style_rules_hide_text():
    css = "/* .a{display:none} */ @import 'x'; .x, #y { color: red; DISPLAY : none } p.z{visibility:hidden} @media print{.a{display:none}}"
    css += " .x.shown{display:block} b{display:none} .a b{display:none} i{display:none} i{display:none;display:inline}"
    page = f"""<style>{css}</style><p class="a x">no<p class=a>one<p id=y>no<p class=z>no<div class=z>two</div>
      <p class="x shown">three<p class=x style="display:block">four <b>no</b><i>five</i>"""
    assert visible_text(page).split() == ["one", "two", "three", "four", "five"]
    assert visible_text("<style media=print>p{display:none}</style><p>kept") == "kept"


def test_packing_is_exact_and_tight(spark):
    rng = random.Random(2)
    texts = [words(rng, rng.randint(1, 700)) for _ in range(300)] + [None, "", "Don't STOP 12 café <|endoftext|>x<|ENDOFTEXT|> a<|startoftext|>, b", words(rng, 6000)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    pieces = packing.token_pieces(spark, documents(spark, texts), path, 512, with_ids=True)
    rows = packing.pack(spark, pieces, 512).toPandas().sort_values(["sequence_id", "offset"])
    plain = Tokenizer.from_file(path)
    for doc_id, own in rows.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == plain.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert own["length"].tolist()[:-1] == [512] * (len(own) - 1)
    for _, own in rows.groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 512
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 512) + 1


def test_packing_ends_when_no_two_pieces_share_a_sequence(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 5)
    pieces = spark.range(30).selectExpr("id AS doc_id", "0 AS piece", "60L AS length")
    rows = packing.pack(spark, pieces, 100).collect()
    assert len(rows) == len({r["sequence_id"] for r in rows}) == 30 and {r["offset"] for r in rows} == {0}


def test_exchanges_empty_a_sequence():
    lengths = [5, 3, 6, 2, 4]
    bins = packing.empty_bins([[0, 1], [2, 3], [4]], lengths, 10)
    assert len(bins) == 2 and sorted(i for one in bins for i in one) == list(range(5))
    assert all(sum(lengths[i] for i in one) <= 10 for one in bins)


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(3)
    item, copied = words(rng, 40), words(rng, 500)
    texts = [words(rng, 80), copied, copied, "123 456", f"{words(rng, 20)} {item}", None, f"{words(rng, 30)} mail a.b@example.com"]
    documents(spark, texts, ["aa"] * 7).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert sorted(packed["doc_id"]) == [0, 1, 6]
