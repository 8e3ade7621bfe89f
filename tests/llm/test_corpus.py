"""Quality scores, line removal, mixing, licences, reputations and the whole pipeline on small tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gaffer.llm import boilerplate, licensing, mixing, quality, reputation


def test_lines_of_many_pages_go_and_copies_do_not_count(spark):
    pages = [(i, f"own line {i}\nmenu\n\nend {i}", "a") for i in range(20)]
    pages += [(100 + i, "copied text\nsecond", "a") for i in range(50)]
    pages += [(200, None, "a"), (201, "", None), (202, "menu", "b"), (203, "menu", "a")]
    frame = spark.createDataFrame(pages, "doc_id long, text string, host string").withColumn("lines", F.lit(1))
    got = {r.doc_id: r.text for r in boilerplate.drop_boilerplate(frame, ratio=0.3, min_pages=3).collect()}
    assert got == {i: None if t is None else t if h != "a" else "\n".join(x for x in t.split("\n") if x != "menu") for i, t, h in pages}


def page(rng, words):
    return "\n".join(" ".join(f"w{rng.randrange(9000)}" for _ in range(10)) for _ in range(words // 10))


def test_a_small_site_loses_its_menu(spark):
    rng = random.Random(6)
    menu, own = page(rng, 240), [f"own words of page {i} and more" for i in range(30)]
    frame = spark.createDataFrame([(i, f"{menu}\n{x}", "a") for i, x in enumerate(own)], "doc_id long, text string, host string")
    assert [r.text for r in boilerplate.drop_boilerplate(frame).orderBy("doc_id").collect()] == own


def test_near_copies_of_a_text_keep_it(spark):
    """A text 300 times, each time with four other words, among 700 pages of which 100 have a menu."""
    rng, texts = random.Random(6), []
    base, menu = [line.split() for line in page(rng, 300).split("\n")], "home news sport weather"
    for i in range(300):
        lines = [list(line) for line in base]
        for k in rng.sample(range(30), 4):
            lines[k][rng.randrange(10)] = f"other{i}"
        texts.append("\n".join(map(" ".join, lines)))
    own = [page(rng, 60) for _ in range(700)]
    rows = texts + [f"{menu}\n{x}" if i < 100 else x for i, x in enumerate(own)]
    for limit in (boilerplate.BROADCAST_LINES, -1):
        boilerplate.BROADCAST_LINES, before = limit, boilerplate.BROADCAST_LINES
        frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").withColumn("host", F.lit("a"))
        got = [r.text for r in boilerplate.drop_boilerplate(frame).orderBy("doc_id").collect()]
        boilerplate.BROADCAST_LINES = before
        assert got == texts + own


def test_mixing_fills_short_leaves_from_siblings_first(spark):
    # Ten words a document; leaf x/1 is short, so x/2 makes up for it and y keeps its own share.
    rows = [(i, "w " * 10, top, leaf) for i, (top, leaf) in enumerate(
        [("x", "1")] * 10 + [("x", "2")] * 200 + [("y", "1")] * 200 + [(None, "1")] * 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, top string, leaf string")
    levels = (F.col("top"), F.col("leaf"))
    mixed = mixing.mix(docs, levels, {"x": 0.5, "y": 0.5}, budget_share=0.5, epochs=2)
    n = {(r.top, r.leaf): r["count"] for r in mixed.groupBy("top", "leaf").count().collect()}
    assert n[("x", "1")] == 20 and n[("x", "2")] == pytest.approx(82, abs=2) and n[("y", "1")] == pytest.approx(102, abs=2)
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, mixing.mix(
        docs.repartition(7), levels, {"x": 0.5, "y": 0.5}, budget_share=0.5, epochs=2).collect()))
    assert mixing.mix(docs.limit(0), levels, {}).count() == 0
    ones = mixing.mix(docs, levels, {"x": 0.5, "y": 0.5}, budget_share=0.5, tokens=F.lit(1))
    assert ones.count() == pytest.approx(205, abs=2)
    assert mixing.mix(docs.withColumn("text", F.lit(None).cast("string")), levels, {}).count() == 0


def test_licences_are_found_whatever_their_form(spark):
    mit = dict(x for x in licensing.known_licences() if "\n" in x[1])["MIT"]
    texts = [mit.upper().replace("LICENSE", "Licence").replace(",", " ,"), "Some text\n  released under the MIT licence!\n", None, "", "MIT"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("licence", F.lit(1))
    got = {r.doc_id: (r.text_licence, r.notices) for r in licensing.find_licences(docs).collect()}
    assert got == {0: ("MIT", []), 1: (None, ["MIT"]), 2: (None, []), 3: (None, []), 4: (None, [])}


def test_licence_files_are_found_filled_in_and_without_title_or_appendix(spark):
    known = {i: t for i, t in licensing.known_licences() if "\n" in t}
    apache, mit = known["Apache-2.0"], known["MIT"]
    texts = {apache.replace("[yyyy] [name of copyright owner]", "2020 Acme"): "Apache-2.0",
             apache[:apache.index("   APPENDIX")]: "Apache-2.0", mit.replace("MIT License\n", ""): "MIT",
             mit.replace("MIT License", "The MIT License (MIT)"): "MIT", mit + "\nand more": None, "MIT License": None,
             known["GPL-3.0"].split("END OF TERMS")[0]: "GPL-3.0", "Released under the MIT License.": "MIT"}
    texts |= {t: i for i, t in known.items()}
    assert {"GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(known)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text_licence for r in licensing.find_licences(docs).orderBy("doc_id").collect()]
    assert got == list(texts.values())


def test_licences_are_found_in_comments_and_in_one_paragraph(spark):
    mit = dict(x for x in licensing.known_licences() if "\n" in x[1])["MIT"].replace("<year> <copyright holders>", "2021 Acme")
    texts = ["\n".join(sign + line for line in mit.split("\n")) for sign in ("# ", " * ", "// ")]
    texts += [" ".join(mit.split()), "Copyright (c) 2020 Jo Doe. " + " ".join(mit[mit.index("Permission"):].split())]
    docs = spark.createDataFrame(list(enumerate(texts + [" ".join(mit.split()) + " But not on Sundays."])), "doc_id long, text string")
    assert [r.text_licence for r in licensing.find_licences(docs).orderBy("doc_id").collect()] == ["MIT"] * 5 + [None]


def test_pipeline_brings_sources_nearer_to_their_shares(spark):
    rows = [(i, "word " * 50, "en", "src0" if i < 600 else f"s{i % 4}", 250) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    mixed = corpus_pipeline.at_target_shares(spark, docs, "")
    # The weights ask for 30 % from this source, which has 60 % of the documents.
    assert mixed.where("source = 'src0'").count() / mixed.count() == pytest.approx(0.3, abs=0.01)


def test_rules_and_reputation(spark):
    urls = {"HTTP://WWW.Example.NET/en/x?y": "allow", "http://a.net/": "block", "http://a.net": "allow", "http://fine.com/a#b": "allow",
            "https://bad.com/x": "block", "no url": "allow", None: "allow"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([(f"http://bad.com/{i}", 1) for i in range(60)] + [(f"http://h{i}.com/", 0) for i in range(300)]
                                     + [("http://fine.com/", 1), (None, None)], "url string, bad int")
    got = {r.url: r for r in reputation.judge_pages(pages, outcomes).join(pages, "page_id").collect()}
    assert {u: r.verdict for u, r in got.items()} == urls
    first = got["HTTP://WWW.Example.NET/en/x?y"]
    assert (first.host, first.path, first.rule) == ("www.example.net", "/en/x", "example.net/en/")
    assert (got["no url"].host, got["no url"].path) == ("", "")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents, a fifth of them shouting, with labels for most."""
    rng, rows = random.Random(4), [(1000, None, "en", "a", 0), (1001, "", None, None, 0)]
    for i in range(400):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.randrange(20, 90))]
        text = " ".join(w.upper() + "!!" for w in words) if i % 5 == 0 else " ".join(words) + "."
        rows.append((i, text, "en", f"s{i % 3}", len(text)))
    rows += [(500 + i, rows[3][1], "en", "s1", 9) for i in range(20)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 5 != 0), 0) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_quality_tells_held_out_documents_apart(spark, corpus):
    rows = quality.document_quality(spark, corpus).where("held_out and doc_id < 400").collect()
    assert len(rows) > 40 and sum(r.predicted == (r.doc_id % 5 != 0) for r in rows) >= 0.95 * len(rows)
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    none = quality.fit_on_labels(docs, spark.read.parquet(f"{corpus}/labels.parquet").limit(0))
    assert {r.score for r in quality.score_documents(docs, none).collect()} == {0.5}


def test_pipeline_keeps_good_documents(spark, corpus):
    docs, kept = spark.read.parquet(f"{corpus}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert len({i for i in range(400) if i % 5} - kept["quality"]) <= 3
    assert kept["lines"] == kept["quality"] and not kept["near_duplicates"] & set(range(500, 520))
    assert corpus_pipeline.run(spark, corpus).count() == docs.count()
