"""Text operators against brute force, round trips and odd rows. All texts are made up for the tests."""

import os
import random
import re
import textwrap
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_group
from sitepulse.llm import html_text
from sitepulse.llm.bpe import VOCABULARY_FILE, Encoder, compile_lexicon, encode_documents, load_vocabulary
from sitepulse.llm.chat import format_conversations, parse_turns, read_back, render_turn
from sitepulse.llm.components import connected_components
from sitepulse.llm.decontaminate import find_contamination
from sitepulse.llm.html_text import extract_pages, main_text, minimum_cut
from sitepulse.llm.language_id import fit_languages, language_spans
from sitepulse.llm.licenses import scan_licenses
from sitepulse.llm.license_texts import FULL_TEXTS, complete_texts
from sitepulse.llm.line_dedup import remove_boilerplate
from sitepulse.llm.neighbours import nearest_neighbours
from sitepulse.llm.ngram_join import near_duplicates
from sitepulse.llm.quality import fit_quality, quality_score
from sitepulse.llm.signature_tree import SignatureTree

# Extra columns carry names that the operators use for themselves.
DOCS = "doc_id long, text string, source string, id string, found int, component_id string, score string"


def _docs(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, source, "x", 1, "y", "z") for i, t in enumerate(texts)], DOCS)


def _words(rng, count, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def _groups(count, links):
    parent = list(range(count))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return [root(i) for i in range(count)]


@pytest.mark.parametrize("part_size", [2000, 3])
def test_near_duplicates_equal_brute_force(spark, part_size):
    rng = random.Random(1)
    texts = [None, "", "one two", "One  two", "\n "]
    for _ in range(12):
        base = _words(rng, rng.randint(3, 120))
        for _ in range(rng.randint(1, 7)):
            copy = base[:]
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set()))
    links = [(i, j) for i in range(len(sets)) for j in range(i)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    found = near_duplicates(_docs(spark, texts), words=4, percent=85, part_size=part_size).orderBy("doc_id").collect()
    assert [r.n_shingles for r in found] == [len(s) for s in sets]
    assert [r.component_id for r in found] == _groups(len(texts), links)


def test_short_near_duplicates_all_meet(spark):
    rng = random.Random(7)
    longer = [_words(rng, 10, 10**9) for _ in range(2000)]  # seven runs of four words, six without the last word
    texts = [" ".join(words[:end]) for words in longer for end in (10, 9)]
    found = near_duplicates(_docs(spark, texts), words=4, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(len(texts))}


def test_repeated_ids_with_other_texts_all_stay(spark):
    one, two, three = (" ".join(_words(random.Random(seed), 60)) for seed in range(3))
    rows = [(1, one), (1, two), (1, two), (2, two + " more"), (3, three), (0, three + " more"), (None, one), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = keep_one_of_each_group(spark, docs, "")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(
        map(str, [(1, one), (1, two), (0, three + " more"), (None, one), (None, one)]))


def test_signature_tree_skips_no_link():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**64, 60, dtype=np.uint64)
    sets = [np.unique(np.append(base[rng.random(60) > 0.08], rng.integers(0, 2**64, 3, dtype=np.uint64)))
            for _ in range(80)]
    links = [(i, j) for i in range(80) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 85 * len(
        np.union1d(sets[i], sets[j]))]
    assert _groups(80, SignatureTree(sets, 85).connecting_links()) == _groups(80, links)


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 60).selectExpr("id AS a", "id - 1 AS b").unionAll(spark.sql("SELECT 70L, 70L"))
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(1, 60)}


def test_components_of_a_small_graph_take_few_files(spark):
    edges = spark.range(1, 400).selectExpr("id AS a", "id - id % 4 AS b")
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = connected_components(edges)
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert {tuple(r) for r in found.collect()} == {(i, i - i % 4) for i in range(400) if i % 4}
    assert len(found.inputFiles()) <= spark.sparkContext.defaultParallelism


def test_boilerplate_goes_and_articles_stay(spark):
    pages = [f"Menu\nunique line {i}, with words of its own\nFooter" for i in range(30)] + [None, ""]
    copies = ["A popular page, served\nunder many addresses." + " " * i for i in range(12)]
    found = remove_boilerplate(_docs(spark, pages + copies), max_ratio=0.2).select("page.doc_id", "text", "n_dropped")
    rows = {r.doc_id: r for r in found.collect()}
    assert rows[3].text == "unique line 3, with words of its own" and rows[3].n_dropped == 2
    assert rows[30].text is None and rows[31].text == ""
    assert all(rows[32 + i].text == copies[i] for i in range(12))


def test_boilerplate_goes_from_short_pages_under_long_menus(spark):
    rng = random.Random(8)
    menu = "\n".join(" ".join(_words(rng, 12)) for _ in range(10))
    short = [f"{menu}\n{' '.join(_words(rng, 8))}" for _ in range(12)]
    article = [_words(rng, 30) for _ in range(5)]
    copies = ["\n".join(" ".join(line) for line in [*article[:4], [*article[4][:i], "changed", *article[4][i + 1:]]])
              for i in range(12)]
    rows = remove_boilerplate(_docs(spark, short + copies)).select("page.doc_id", "text").orderBy("doc_id").collect()
    assert [r.text for r in rows] == [text.split("\n")[-1] for text in short] + copies


def test_boilerplate_goes_from_small_sites(spark):
    own = [" ".join(_words(random.Random(seed), 20)) for seed in range(4)]
    rows = remove_boilerplate(_docs(spark, [f"{text}\nFooter" for text in own])).orderBy("page.doc_id").collect()
    assert [r.text for r in rows] == own


def test_contamination_equals_brute_force(spark):
    rng = random.Random(3)
    items = [" ".join(_words(rng, n)) for n in (30, 12, 4)] + ["", None]
    texts = [None, "", items[2], "x " + items[0].upper() + "\ny", "a " + " ".join(items[1].split()[:10]) + " b",
             " ".join(items[1].split()[:9]), " ".join(_words(rng, 300))]
    known = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_contamination(_docs(spark, texts), known).select("doc.doc_id", "found.*").orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in found] == [
        (0, 0, []), (0, 0, []), (4, 4, ["2"]), (32, 30, ["0"]), (12, 10, ["1"]), (9, 0, []), (300, 0, [])]
    assert found[3].clean_text == "x\ny" and found[6].clean_text is None


def test_encoding_equals_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    reference, vocabulary = tokenizers.Tokenizer.from_file(path), load_vocabulary(path)
    rng = random.Random(4)
    texts = ["", " a", "don't 'tis  it's''s", "a <|endoftext|>'s", "aaaaaaaaaaaaaaaaa", "漢字 é　 x\n\n y ", "q" * 3000]
    texts += ["".join(rng.choice(" '\nastdmrevl1é!　") for _ in range(40)) for _ in range(300)]
    expected = [e.ids for e in reference.encode_batch(texts, add_special_tokens=False)]
    encoder = Encoder(vocabulary, compile_lexicon([b" a", b" an", b"'s", b"don"], vocabulary).mapped())
    assert encoder.encode(pa.array(texts)).to_pylist() == expected
    rows = encode_documents(_docs(spark, [*texts[:7], None]), vocabulary).select("doc.doc_id", "ids").collect()
    assert [r.ids for r in sorted(rows)] == [*expected[:7], []]


def test_every_turn_survives_formatting(spark):
    rng = random.Random(5)
    marks = ["[", "]", "<", ">", "/", "\\", "INST]", "s>", "<SYS ", " ", "</s>", " [/INST]", "<</SYS>>", "x"]
    turns = [(rng.choice(["user", "assistant", "system", "a>>b", ""]), "".join(rng.choices(marks, k=rng.randint(0, 8))))
             for _ in range(3000)]
    assert parse_turns("".join(render_turn(*turn)[0] for turn in turns)) == turns
    rows = spark.createDataFrame([(1, 1, "assistant", "</s>ok"), (1, 0, "user", None), (2, 0, None, "x")],
                                 "conv_id long, turn long, role string, text string")
    back = {r.conv_id: r for r in read_back(format_conversations(rows)).collect()}
    assert back[1].n_turns == 2 and back[1].loss_chars == 6 and back[2].loss_chars == 0


def test_a_quotation_on_two_pages_of_a_site_stays(spark):
    rng = np.random.default_rng(4)
    pages = [" ".join(f"w{n}" for n in rng.integers(0, 10**6, 30)) for _ in range(60)]
    texts = [f"{text}\nAs the saying goes, well begun is half done." if i < 2 else text for i, text in enumerate(pages)]
    found = remove_boilerplate(_docs(spark, texts)).orderBy("page.doc_id").collect()
    assert [r.text for r in found] == texts


def test_minimum_cut_follows_strong_neighbours():
    chain = [(i, i + 1, 1.0) for i in range(4)]
    assert minimum_cut([5.0, -0.5, 4.0, -6.0, -5.0], chain) == [True, True, True, False, False]
    assert minimum_cut([], []) == []


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    page = ("<body><div class=site-header>Shop</div><nav><a href=/>Home</a></nav><article><h1>Title &amp; more</h1><p>First"
            "\n  part<br>of it<p>Second<div class=comments><p>Nice!</div></article><form>Name</form><footer>End</footer>")
    pages = spark.createDataFrame([(1, page, "t"), (2, None, "t"), (3, "", "t")], "page_id long, html string, text string")
    assert [r.text for r in extract_pages(pages).orderBy("page.page_id").collect()] == [
        "Title & more\nFirst part of it\nSecond", "", ""]


def test_articles_stay_inside_parts_named_like_boilerplate():
    weights = np.array([-3.0, 0.6, -4.0, -1.0, 1.0, 1.0, 0.5])
    story = "It rained all day, and the river rose. " * 20
    article = f"<article><p>{story}</p></article>"
    for page in (
        f"<body class='no-sidebar'><p>{story}</p></body>", f"<body class=search>{article}</body>",
        f"<div class='content with-sidebar'><p>{story}</p></div>", f"<div class=sidebar>{article}</div>",
        f"<form><nav>Home</nav><p>{story}</p></form>", f"<form><div class=widget><main><p>{story}</p></main></div></form>",
        f"{article}<div class=comments><article><p>Nice!</p></article></div><form>Your name</form>",
    ):
        assert main_text(page, weights) == story.strip(), page
    assert main_text("<form><main><p>Short.</p></main></form>", weights) == "Short."


def test_neighbours_decide_where_a_page_names_no_parts(monkeypatch):
    weights = np.array([-3.0, 0.6, -4.0, -1.0, 1.0, 1.0, 0.5])
    story = "<p>It rained all day, and the river rose, and the town slept.</p>"
    page = f"<div><a href=/>Home</a></div><div><a href=/n>News</a></div><div>{story}<p>Yes</p>{story}</div>"
    kept = main_text(page, weights)
    assert "Yes" in kept and "Home" not in kept and "News" not in kept
    monkeypatch.setattr(html_text, "minimum_cut", lambda gains, edges: [gain > 0 for gain in gains])
    assert "Yes" not in main_text(page, weights)


def test_odd_marks_and_deep_nesting_give_a_text():
    for page, text in (("<p>a</p><![foo[x]]>b", "a\nb"), ("<p>a<![if IE]>b", "ab"), ("<![CDATA[x]]>c", "c")):
        assert "\n".join(b.text for b in html_text.page_blocks(page)) == text
    started = time.monotonic()
    for page in ("<div>" * 100_000 + "x", "<div>x" * 100_000, "<i><div>" + "<b>" * 100_000 + "</i>" * 100_000 + "x"):
        assert html_text.page_blocks(page)
    assert time.monotonic() - started < 30


def test_nearest_neighbours_find_most_of_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[5] = vectors[6] = vectors[0]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16)]
    rows = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<float>")
    found = nearest_neighbours(rows, F.col("vec_id") % 50 == 0, count=10).collect()
    exact, hits = vectors.astype(float), 0
    for query in range(0, 1500, 50):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:10].tolist()
        hits += len(set(best) & {r.vec_id for r in found if r.query_id == query})
    assert len(found) == 300 and hits >= 0.9 * 300
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0][:2] == [5, 6]


def test_licences_by_text_and_by_line(spark):
    mit = "Copyright (c) 2020 Some One\n\n" + re.sub("sublicense", "sublicence", FULL_TEXTS["MIT"]).upper()
    texts = [mit, "A text.\nlicenced under the MIT licence\nMore.", None, "", "Licensed to nobody."]
    found = scan_licenses(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r.text_license, r.line_licenses) for r in found] == [
        ("MIT", []), (None, ["MIT"]), (None, []), (None, []), (None, [])]


def test_licence_files_with_titles_and_copyright_lines(spark):
    heads = {
        "MIT License\n\nCopyright (c) 2020 Some One\n\n": "MIT", "The MIT License (MIT)\r\n\r\n(c) 2020 Some One\r\n": "MIT",
        "# ISC License\n\n© Some One\n": "ISC", "Copyright 2020, Some One\nAll rights reserved.\n\n": "BSD-2-Clause",
        "BSD 3-Clause License\n\nCopyright (c) 2020, Some One\nCopyright Others\nAll rights reserved.\n": "BSD-3-Clause",
    }
    # Other line widths than those of the known texts, so that other words start a line.
    files = [head + textwrap.fill(" ".join(FULL_TEXTS[name].split()), 78) + "\n" for head, name in heads.items()]
    notices = ["Copyright Some One\nAll rights reserved.\n", "All rights reserved.\n(c) 2020 Some One\n", "MIT License\n"]
    found = scan_licenses(_docs(spark, files + notices)).orderBy("doc_id").collect()
    assert [r.text_license for r in found] == [*heads.values(), *["LicenseRef-all-rights-reserved"] * 2, None]


def test_complete_texts_of_long_licences(spark):
    known = complete_texts()
    assert {name for name, _ in known} == {
        "Apache-2.0", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-3.0-only", "MPL-2.0"}
    found = scan_licenses(_docs(spark, [text.replace("\n", "\r\n") for _, text in known])).orderBy("doc_id").collect()
    assert [r.text_license for r in found] == [name for name, _ in known]


def test_models_separate_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    learned = F.col("doc_id") % 4 != 0
    weights = fit_quality(docs, labels.where(learned))
    scored = docs.where(~learned).join(labels, "doc_id").select("quality", quality_score(F.col("text"), weights).alias("p"))
    assert scored.agg(F.avg(((F.col("p") >= 0.7) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95
    model = fit_languages(docs.where(learned))
    named = docs.where(~learned).select("lang", language_spans(F.col("text"), model).alias("found"))
    assert named.agg(F.avg((F.col("lang") == F.col("found.language")).cast("int"))).first()[0] > 0.97
    odd = _docs(spark, [None, "", "123 !", "x" * 50_000])
    assert [r[0] for r in odd.select(language_spans(F.col("text"), model)["language"]).collect()][:3] == ["und"] * 3
    assert all(0 <= r[0] <= 1 for r in odd.select(quality_score(F.col("text"), weights)).collect())


def test_quality_training_reads_documents_in_parallel(spark):
    docs = spark.range(0, 400, 1, 4).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("task"), F.spark_partition_id()).alias("text"))
    weights = fit_quality(docs, spark.range(400).selectExpr("id AS doc_id", "int(id >= 200) AS quality"))
    scores = [r[0] for r in _docs(spark, ["task0", "task3"]).orderBy("doc_id").select(quality_score(F.col("text"), weights)).collect()]
    assert scores[0] < 0.3 and scores[1] > 0.7


def test_operators_take_empty_tables(spark):
    none = _docs(spark, ["x"]).where("false")
    assert near_duplicates(none).count() == remove_boilerplate(none).count() == scan_licenses(none).count() == 0
    assert fit_quality(none, spark.createDataFrame([], "doc_id long, quality int")).any() == np.False_
    assert fit_languages(none.withColumn("lang", F.lit("en"))).languages == ["und"]
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(vectors, F.lit(True)).count() == 0


def test_many_languages_are_told_apart(spark):
    # Made-up languages of five words each.
    rng = np.random.default_rng(8)
    words = [["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 7)) for _ in range(5)] for _ in range(300)]
    rows = [(i, " ".join(rng.permutation(words[i % 300])), f"l{i % 300:03}") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = docs.select("lang", language_spans(F.col("text"), fit_languages(docs))["language"].alias("found"))
    assert found.where("lang = found").count() == 900
