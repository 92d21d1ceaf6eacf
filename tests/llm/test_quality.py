"""Quality rules, weak labels, benchmark leaks, pages and shards."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from epilake.llm.outliers import quality_verdicts, text_counts
from epilake.llm.pages import extract_pages, parse_page
from epilake.llm.shards import byte_balanced_shards
from epilake.llm.templates import find_benchmark_leaks
from epilake.llm.weak_labels import ABSTAIN, BAD, GOOD, estimate_labellers, score_quality
from epilake.session import read_feed


def test_text_counts():
    text = "A b c\nA b c\n\n# x|y A b c $"
    assert text_counts(text)[:5] == (12, 14, 3, 1, 9)
    assert text_counts("") == (0,) * 8


def test_quality_rules_reject_junk_and_odd_texts(make_documents, odd_texts):
    draw = random.Random(5)
    prose = [(1000 + i, " ".join(draw.choice("some plain words that people write every day about things".split()) + str(draw.randrange(900)) for _ in range(120)) + ".") for i in range(260)]
    junk = [(5000 + i, " ".join(f"W{draw.randrange(900)}$$$%%%" for _ in range(120))) for i in range(5)]  # made up
    kept = {row.doc_id: row.kept for row in quality_verdicts(make_documents(prose + junk + odd_texts)).collect()}
    assert all(kept[i] for i, _ in prose) and not any(kept[i] for i, _ in junk)
    assert not any(kept[i] for i in (1, 2, 3, 6, 7, 8)) and len(kept) == 274
    assert quality_verdicts(make_documents([])).count() == 0


def test_each_row_is_judged_once(make_documents, odd_texts):
    draw = random.Random(6)
    prose = [(i % 150, " ".join(f"{draw.choice('some plain words that people write'.split())}{draw.randrange(900)}" for _ in range(90))) for i in range(300)]
    rows = prose + [(None, prose[0][1])] * 2 + odd_texts
    judged = quality_verdicts(make_documents(rows)).collect()
    assert len(judged) == len(rows) and sum(row.doc_id is None for row in judged) == 2
    assert all((row.distance is None) == row.base_failed for row in judged)
    scored = score_quality(make_documents(rows)).collect()
    assert len(scored) == len(rows) - 2


def test_labellers_are_weighed_by_how_often_they_agree():
    draw = np.random.default_rng(3)
    truth = draw.random(5000) < 0.5
    votes = np.stack([np.where(draw.random(5000) < right, truth, ~truth) for right in (0.95, 0.9, 0.6)], axis=1)
    votes = np.where(draw.random(votes.shape) < 0.3, ABSTAIN, np.where(votes, GOOD, BAD))
    right, good = estimate_labellers(votes, np.ones(5000))
    assert np.allclose(right, (0.95, 0.9, 0.6), atol=0.06)
    assert ((good > 0.5) == truth)[good != 0.5].mean() > 0.9


def test_classifier_agrees_with_labels_it_never_saw(spark, make_documents, odd_texts):
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(root, "sf0.01")
    rows = score_quality(read_feed(spark, folder, "documents")).join(read_feed(spark, folder, "labels"), "doc_id").collect()
    assert np.mean([row.kept == (row.quality == 1) for row in rows]) > 0.95
    assert np.mean([row.kept for row in rows if row.quality == 1]) > 0.97
    assert score_quality(make_documents(odd_texts)).count() == len(odd_texts)
    assert score_quality(make_documents([])).count() == 0


def test_leaks_with_swapped_values_are_found(spark, make_documents):
    # Invented questions.
    items = [(1, "A farmer named Alice has 12 cows and buys 7 more. How many cows does Alice have after she pays 12 coins for each of them?"), (2, None), (3, "Too short"), (4, "")]
    filler = "It rained all day and the road was wet. "
    rows = [
        (1, filler + items[0][1].lower().replace("alice", "Alice") + " " + filler),
        (2, filler + items[0][1].replace("Alice", "Boris").replace("12", "35").replace("7", "9")),
        (3, filler + items[0][1].replace("named Alice", "named Boris").replace("12 cows", "35 cows").replace("does Alice", "does Carla")),
        (4, filler * 50), (5, None), (6, ""), (7, "A farmer named Alice has 12 cows."), (8, "Too short"),
    ]
    found = find_benchmark_leaks(make_documents(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(row.doc_id, row.item_id, row.same_values) for row in found} == {(1, 1, True), (2, 1, False), (8, 3, True)}


def test_leaks_with_names_that_start_sentences_are_found(spark, make_documents):
    # An invented question.
    item = "Tom has 3 apples. Anna has 5 apples. Tom gives Anna 2 apples. How many apples does Tom have now?"
    renamed = item.replace("Tom", "Boris").replace("Anna", "Carla")
    rows = [(1, item), (2, f"It rained. {renamed} It rained."), (3, renamed.replace("does Boris", "does Carla")), (4, "Tom has 3 apples. It rained.")]
    found = find_benchmark_leaks(make_documents(rows), spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {(row.doc_id, row.same_values) for row in found} == {(1, True), (2, False)}


def test_short_items_and_items_of_values_are_found_word_for_word(spark, make_documents):
    # Invented questions.
    items = [(1, "Who wrote Hamlet?"), (2, "12 * 7 + 30 - 5 / 2 = 9"), (3, "Yes."), (4, "Who is Ada Byron?"), (5, "...")]
    rows = [
        (1, "It rained. Who wrote Hamlet? It rained."), (2, "Who wrote Faust? Yes. It rained."), (3, "So 12 * 7 + 30 - 5 / 2 = 9 it is"),
        (4, "So 13 * 7 + 31 - 5 / 2 = 9 it is"), (5, "yes"), (6, "who is Ada Byron"), (7, "Who is Ada Lovelace?"), (8, "..."), (9, None),
    ]
    found = find_benchmark_leaks(make_documents(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(row.doc_id, row.item_id, row.same_values) for row in found} == {(1, 1, True), (3, 2, True), (5, 3, True), (6, 4, True)}


def test_page_text(spark):
    # An invented page with unclosed tags.
    page = """<!DOCTYPE html><html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body>
    <nav><ul><li><a href="/">Home</a><li><a href="/b">News</a></ul></nav><div class="cookie-notice">We use cookies. Accept them?</div>
    <article><h1>A  title</h1><p>First <a href="x">linked</a> words &amp; caf&eacute;.<p>Second<b>bold</b> line<br>break. It goes on for a while, as texts do.</p><div class="ad"><a href="/">Buy</a></div></article>
    <section class="comments"><div class="comment"><p>Great post! I agree.</p></div></section><footer>&copy; Nobody</footer></body></html>"""
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", page)], "page_id long, url string, html string")
    got = {row.page_id: (row.text, row.n_chars) for row in extract_pages(pages).collect()}
    text = "A title First linked words & café. Secondbold line break. It goes on for a while, as texts do."
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: (text, len(text))}


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<br><p>", "<!-- x --> "])
def test_a_head_that_is_not_closed_ends_where_the_body_starts(start):
    page = f"<html><head><meta charset=utf-8><title>No</title><template><p>no</p></template>\n<style>p {{}}</style>{start}An invented text."
    assert "".join(text for _, text in parse_page(page)[1]).split() == ["An", "invented", "text."]


def test_shards_are_contiguous_and_balanced(make_documents, odd_texts):
    rows = odd_texts + [(i, "x" * (i % 50)) for i in range(100, 4100)]
    texts = {i: (text or "").encode() for i, text in rows}
    got = sorted(byte_balanced_shards(make_documents(rows), 8).collect())
    assert [(row.doc_id, row.size, row.text_crc32) for row in got] == [(i, len(texts[i]) + 1, zlib.crc32(texts[i])) for i in sorted(texts)]
    assert [row.shard for row in got] == sorted(row.shard for row in got)
    # A cut falls between two documents, so a shard misses its share by less than the largest one.
    sizes = [sum(row.size for row in got if row.shard == shard) for shard in range(8)]
    assert max(abs(size - sum(sizes) / 8) for size in sizes) <= max(row.size for row in got)
    for shard in range(8):
        assert [row.slot for row in got if row.shard == shard] == list(range(sum(row.shard == shard for row in got)))
    assert byte_balanced_shards(make_documents([])).count() == 0


def test_pipeline_removes_repeated_lines_whatever_their_share(spark, make_documents):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    line = "This invented line stands in several documents."
    rows = [(1, f"{line}\nFirst"), (2, f"{line}\nSecond\n{line}"), (3, f"{line}\n \n{line}"), (4, None), (5, "")]
    got = corpus_pipeline.drop_repeated_lines(spark, make_documents(rows), "").collect()
    assert {row.doc_id: (row.text, row.n_chars) for row in got} == {1: (rows[0][1], len(rows[0][1])), 2: ("Second", 6), 4: (None, None), 5: ("", 0)}


def test_pipeline_keeps_one_row_for_each_id(spark, make_documents):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    draw = random.Random(7)
    prose = [(i, " ".join(f"{draw.choice('some plain words that people write'.split())}{draw.randrange(900)}" for _ in range(90))) for i in range(40)]
    docs = make_documents([*prose, prose[3], (4, "Not first " + prose[4][1]), (None, prose[5][1]), (50, None), (50, "")]).withColumnRenamed("key", "repeats")
    kept = corpus_pipeline.drop_poor_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((row.doc_id, row.text) for row in kept.collect()) == [(i, min(text, "Not first " + text) if i == 4 else text) for i, text in prose]
    assert corpus_pipeline.drop_repeated_lines(spark, kept, "").count() == 40
    none = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES[:3]:
        none = stage(spark, none, "")
        assert none.columns == docs.columns and none.count() == 0


def test_pipeline_keeps_good_documents_once(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(root, "sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    ids = {row.doc_id for row in packed.select("doc_id").distinct().collect()}
    labels = {row.doc_id: row.quality for row in read_feed(spark, folder, "labels").collect()}
    judged = [labels[i] for i in ids if i in labels]
    assert sum(judged) > 0.9 * len(judged) > 0.7 * sum(labels.values())
    assert len(ids) < read_feed(spark, folder, "documents").count()
