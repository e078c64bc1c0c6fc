"""Learned operators: held-out accuracy, even treatment of groups, and odd rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from trestle.llm.languages import LETTERS, document_languages, forward, held_out, learn, predict_languages, train_languages, vocabulary
from trestle.llm.toxicity import document_toxicity, remove_toxic, score_toxicity, swap_groups, train_toxicity
from trestle.llm.words import scan_words


def test_all_segmentations_count():
    # Pieces and words made up for the test.
    pieces = [b"a", b"b", b"ab", b"ba", b"aba"]
    model = learn({"x": {b"abab": 5, b"aba": 2}, "y": {b"bbb": 4}}, pieces)
    chance = [dict(zip(sorted(pieces, key=lambda p: _place(model, p)), model.probabilities[:, k], strict=True)) for k in (0, 1)]
    for word in (b"abab", b"babba"):
        part = scan_words(np.frombuffer(word, np.uint8), np.array([0, len(word)]), LETTERS)
        got = np.exp(forward(model, part, part.start, part.end - part.start))[0]
        for k in (0, 1):
            total = 0.0
            for cuts in itertools.product([0, 1], repeat=len(word) - 1):
                edges = [0, *[i + 1 for i, c in enumerate(cuts) if c], len(word)]
                total += np.prod([chance[k].get(word[a:b], 0.0) for a, b in itertools.pairwise(edges)])
            assert np.isclose(got[k], total)


def _place(model, piece):
    part = scan_words(np.frombuffer(piece, np.uint8), np.array([0, len(piece)]), LETTERS)
    return int(model.places(part, part.start, len(piece))[0])


def test_held_out_languages(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    got = document_languages(spark, sf001).join(known, "doc_id").where("held_out and lang is not null").collect()
    assert len(got) > 100 and np.mean([r.lang == r.lang_pred for r in got]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_texts_have_a_language(spark):
    model = learn({"en": {b"the": 9, b"and": 5}, "de": {b"der": 9, b"und": 5}}, vocabulary())
    # Texts made up for the test.
    rows = [(1, "the and"), (2, "DER und"), (3, None), (4, ""), (5, "12 !"), (6, "t" * 100_000), (None, "the")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int")
    got = {r.doc_id: r for r in predict_languages(docs, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 5, None)] == ["en", "de", "und", "und", "und", "en"]
    assert got[6].lang_pred in ("en", "de")
    assert predict_languages(docs.limit(0), model).count() == 0
    assert {r.lang_pred for r in predict_languages(docs, learn({}, vocabulary())).collect()} == {"und"}


def test_held_out_toxicity(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    got = document_toxicity(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    flagged = [r for r in got if r.predicted]
    assert np.mean([r.toxic for r in flagged]) > 0.95
    assert len(flagged) > 0.6 * sum(r.toxic for r in got)


def test_groups_are_treated_alike(spark):
    # Sentences made up for the test; in the labelled ones, one group is insulted more often.
    pick = random.Random(1)
    filler = [f"word{i}" for i in range(50)]
    rows = []
    for i in range(600):
        toxic = i % 2
        group = pick.choices(["muslims", "christians"], [5, 1] if toxic else [1, 5])[0]
        rows.append((i, " ".join(pick.choices(filler, k=8)) + f" {group} " + ("vile" if toxic and i % 3 else "calm"), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    score = lambda text: float(model.scores(pa.array([text]))[0])
    assert abs(score("word1 muslims") - score("word1 christians")) < 0.05
    assert score("vile muslims") > 0.7 > score("calm muslims")
    assert swap_groups("Muslims and men") == "jews and girls"


def test_sampled_classes_keep_their_shares(spark):
    # Texts made up for the test: one in ten is toxic, and no word tells which.
    rows = [(i, f"word{i % 7}", int(i % 10 == 0)) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"), examples=100)
    assert abs(float(model.scores(pa.array(["word1"]))[0]) - 0.1) < 0.03


def test_odd_rows_have_a_score(spark):
    # Rows made up for the test.
    docs = spark.createDataFrame([(1, None, 0), (1, "", 0), (None, "x" * 100_000, 0)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 0)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    assert all(0 <= r._toxicity <= 1 for r in score_toxicity(docs, model).collect())
    assert train_toxicity(docs, labels.limit(0)).offset < 0
    assert remove_toxic(docs.limit(0), model).count() == 0
    assert remove_toxic(docs, train_toxicity(docs, labels.limit(0))).columns == docs.columns
    assert docs.select(F.count("*")).first()[0] == 3


def test_languages_without_spaces(spark):
    # Sentences put together for the test from common words.
    words = {
        "zh": "我们 今天 在 学校 学习 中国 历史 他们 喜欢 吃 苹果 明天 去 北京 工作 这个 问题 很 重要 没有 时间".split(),
        "ja": "私たち は 今日 学校 で 日本 の 歴史 を 勉強 します 彼 リンゴ が 好き です 明日 東京 に 行きます 時間".split(),
    }
    pick = random.Random(4)
    rows = [(i, "".join(pick.choices(words[lang], k=40)) + "。", lang) for i, lang in enumerate(["zh", "ja"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = predict_languages(docs, train_languages(docs, vocabulary())).where(held_out(F.col("doc_id"))).collect()
    assert len(got) > 10 and all(r.lang_pred == r.lang for r in got)
