"""Language, quality, leak and line operators on small made-up texts and on held-out rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelscope.llm import decontamination, jobs, language
from reelscope.llm.quality_rules import measure_quality
from reelscope.llm.template_lines import drop_template_lines
from tests.llm import brute

ODD = [None, "", " \n\t", "1234 !?", "x"]


def _prose(rng, n):
    return " ".join(rng.choice("ab cd ef gh ij kl mn op".split()) + rng.choice("qrstuvwxyz") + rng.choice("aeiou") for _ in range(n))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    layer = [rng.normal(0, 0.5, s) for s in ((256, 3 * language.HIDDEN), (language.HIDDEN, 2 * language.HIDDEN), (language.HIDDEN,) * 2)]
    data, toward = rng.integers(0, 256, (3, 6)), rng.normal(0, 1, (6, 3, language.HIDDEN))
    loss = lambda: float((language._run_layer(layer, data, keep=True)[0] * toward).sum())
    found = language._backpropagate(layer, data, language._run_layer(layer, data, keep=True)[1], toward)
    for part, gradient in zip(layer, found):
        at = tuple(rng.integers(0, s) for s in part.shape) if part.shape[0] != 256 else (data[1, 2], 5)
        part[at] += 1e-2
        up = loss()
        part[at] -= 2e-2
        assert gradient[at] == pytest.approx((up - loss()) / 2e-2, rel=0.05, abs=1e-2)
        part[at] += 1e-2


def test_languages_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = jobs.identify_languages(spark, sf001).join(truth, "doc_id").where("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.95 * len(rows) > 0


def test_odd_texts_have_no_language(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    model = language.train(["the cat", "le chat"] * 5, ["en", "fr"] * 5, steps=3)
    found = [r[0] for r in docs.orderBy("doc_id").select(language.identify(F.col("text"), model)["lang"]).collect()]
    assert found[:4] == ["und"] * 4 and found[4] in ("en", "fr")
    untrained = language.train([], [])
    assert docs.where(language.identify(F.col("text"), untrained)["lang"] == "und").count() == len(ODD)


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = jobs.score_quality(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.9


def test_quality_measures_match_plain_counting(spark):
    rng = random.Random(2)
    texts = [*ODD, "a b c d e f g h " * 6, "one line\none line\n \n\none line", "# $x | <b> ü", "THE cat\u000b\u000csat\r\non"]
    texts += ["\n".join(_prose(rng, 9) for _ in range(5)) for _ in range(5)] + [" ".join(rng.choice("ab") for _ in range(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit("clash"))
    for row in measure_quality(docs).collect():
        text = texts[row.doc_id] or ""
        words, covered, seen = brute.words(text), set(), {}
        for i in range(len(words) - 7):
            j = seen.setdefault(tuple(words[i:i + 8]), i)
            covered.update([*range(i, i + 8), *range(j, j + 8)] if i != j else [])
        lines = [x for x in text.split("\n") if brute.words(x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)), text
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(7)
    items = [(i, f"Question {_prose(rng, 20)}? Answer {_prose(rng, 6)}.") for i in range(30)]
    texts = [*ODD, *[_prose(rng, 300) for _ in range(20)], _prose(rng, 500) + " " + items[3][1].upper() + _prose(rng, 90),
             items[4][1] + " " + items[9][1], items[5][1].split("?")[0] + _prose(rng, 40), _prose(rng, 40_000) + "\n" + items[0][1]]
    indexes = decontamination.build_indexes(spark.createDataFrame(items + [(None, "x"), (99, None), (98, " ")], "item_id long, text string"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", decontamination.leaked_items(F.col("text"), indexes).alias("found")).collect()
    assert {r.doc_id: r.found for r in rows if r.found} == {25: [3], 26: [4, 9], 28: [0]}
    assert docs.where(F.size(decontamination.leaked_items(F.col("text"), [])) > 0).count() == 0


def test_retrieval_finds_every_item_above_the_threshold():
    rng = random.Random(8)
    items = [_prose(rng, rng.randrange(3, 30)) for _ in range(50)]
    index = decontamination.BenchmarkIndex.build(list(range(50)), items)
    quotes = [" ".join(rng.sample(items[rng.randrange(50)].split(), 3) + _prose(rng, 12).split()) for _ in range(100)]
    found = index.leaks(pa.array(quotes, pa.large_string()), 0.4, 0.0)
    for text, hits in zip(quotes, found):
        query = index.term_of[np.isin(index.vocabulary, decontamination.words_of(pa.array([text], pa.large_string()), plain=True).hashes)]
        own = [slice(a, b) for a, b in zip(index.starts[:-1], index.starts[1:])]
        assert hits == {i for i in range(50) if index.weights[own[i]][np.isin(index.terms[own[i]], query)].sum() >= 0.4}


def test_weights_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    rng = random.Random(15)
    items = spark.createDataFrame([(i, _prose(rng, rng.randrange(3, 40))) for i in range(60)], "item_id long, text string")

    def weights():
        return {(int(index.item_ids[i]), int(word_of[index.terms[j]])): float(index.weights[j])
                for index in decontamination.build_indexes(items)
                for word_of in [index.vocabulary[np.argsort(index.term_of)]] for i in range(len(index.item_ids))
                for j in range(index.starts[i], index.starts[i + 1])}
    whole = weights()
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 10)
    assert len(decontamination.build_indexes(items)) > 1 and weights() == pytest.approx(whole)


def test_template_lines_go_and_copies_stay(spark):
    rng = random.Random(9)
    line = lambda i: f"Posted by user {i} on 2020-01-{i:02d} in general news"
    copy = "\n".join(_prose(rng, 12) for _ in range(4))
    texts = ODD + [f"{_prose(rng, 12)}\n{line(i)}\n\n{_prose(rng, 15)}" for i in range(1, 15)] + [copy] * 30 + [line(1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("template", F.lit("clash"))
    rows = {r.doc_id: r for r in drop_template_lines(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i].text == (text and "\n".join(x for x in text.split("\n") if not x.startswith("Posted")))


def test_shared_blocks_go_whole(spark):
    """Every line of a shared block goes, also inner lines and the last line of the text."""
    rng = random.Random(10)
    for size in (2, 3, 5):
        block = [f"Shared {i} {_prose(rng, 4)}" for i in range(size)]
        bodies = [f"{_prose(rng, 20)}\n{_prose(rng, 30)}" for _ in range(12)]
        texts = ["\n".join([body, *block]) for body in bodies]
        rows = drop_template_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
        assert {r.doc_id: r.text for r in rows} == dict(enumerate(bodies))


def test_copies_neither_make_nor_hide_a_template(spark):
    """A large group of near copies keeps its own lines and loses the line that unrelated documents share."""
    rng = random.Random(11)
    shared, page = "All of this may be used freely", [_prose(rng, 15) for _ in range(12)]
    bodies = [_prose(rng, 30) for _ in range(12)] + ["\n".join(page)] * 40
    for i in range(40):
        lines = list(page)
        lines[i % 12] = f"edit{i} " + lines[i % 12]
        bodies.append("\n".join(lines))
    docs = spark.createDataFrame([(i, f"{body}\n{shared}") for i, body in enumerate(bodies)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_template_lines(docs).collect()} == dict(enumerate(bodies))


def test_long_lines_need_fewer_documents(spark):
    rng = random.Random(12)
    long, short = "This text is free for all to use", "All free"
    bodies = [_prose(rng, 30) for _ in range(6)]
    docs = spark.createDataFrame([(i, f"{long}\n{body}\n{short}") for i, body in enumerate(bodies)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_template_lines(docs).collect()} == {i: f"{b}\n{short}" for i, b in enumerate(bodies)}


def test_boilerplate_goes_from_rows_that_share_an_id_or_have_none(spark):
    rng = random.Random(13)
    bodies = [_prose(rng, 30) for _ in range(12)]
    ids = [1, 1, None, None, *range(2, 10)]
    docs = spark.createDataFrame([(i, f"{b}\nAll of this may be used freely", 0) for i, b in zip(ids, bodies)],
                                 "doc_id long, text string, n_chars long")
    left = corpus_pipeline.drop_boilerplate(spark, docs, "").collect()
    assert sorted(map(tuple, left), key=str) == sorted(((i, b, len(b)) for i, b in zip(ids, bodies)), key=str)


def test_one_row_of_each_group_of_copies_is_left(spark):
    rng = random.Random(14)
    a, b, c, d = (_prose(rng, 60) for _ in range(4))
    rows = [(1, a), (1, a), (None, a), (2, a + " end"), (None, b), (None, b), (None, b + " end"), (3, c), (3, d), (4, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in corpus_pipeline.keep_one_copy(spark, docs, "").collect()]
    of_b = [r for r in left if r[1] and r[1].startswith(b)]
    assert len(of_b) == 1
    assert sorted((r for r in left if r not in of_b), key=str) == sorted([(1, a), (3, c), (3, d), (4, ""), (None, None)], key=str)


def test_pipeline_on_odd_rows(spark, data_root):
    path = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{path}/documents.parquet").withColumn("label", F.lit(1)).withColumn("kept", F.lit("x"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, path)
        assert left.columns == docs.columns and 0 < left.count() <= docs.count()
        assert stage(spark, docs.limit(0), path).count() == 0
    assert corpus_pipeline.run(spark, path).groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
