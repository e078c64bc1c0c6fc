"""Fingerprints estimate what full shingle sets say; dialogues render from every side."""

from __future__ import annotations

import re
from hashlib import sha256

from pyspark.sql import functions as F

from trestle.llm import fingerprints as fp
from trestle.llm.perspectives import conversation_perspectives, rotate_perspectives


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def alike(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def sketched(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    df = df.select("*", fp.word_hashes(F.col("a")).alias("wa"), fp.word_hashes(F.col("b")).alias("wb"))
    return df.select("a", "b", fp.sketch(F.col("wa")).alias("x"), fp.sketch(F.col("wb")).alias("y"))


def test_estimates(spark):
    # Numbered words made up for the test.
    long = [" ".join(map(str, range(a, b))) for a, b in ((0, 3000), (1000, 4000), (0, 1500))]
    rows = [(long[0], long[1]), (long[2], long[0]), ("a b c", "a b c"), ("a b c", "a b d"), ("", None), ("", "x"), ("a b c d e f", "b c d e f")]
    x, y = F.col("x"), F.col("y")
    got = sketched(spark, rows).select("a", "b", fp.resemblance(x, y).alias("r"), fp.containment(x, y).alias("c"), fp.distinct_shingles(x).alias("n")).collect()
    for row in got:
        a, b = shingles(row.a), shingles(row.b)
        assert abs(row.r - alike(row.a, row.b)) < 0.15
        assert abs(row.n - len(a)) <= 0.3 * len(a)
        assert row.c is None if not a else abs(row.c - len(a & b) / len(a)) < 0.3
    small = [r.r for r in got][2:]
    assert small == [1.0, 0.0, 1.0, 0.0, 0.5]


def test_parts_merge_into_the_whole(spark):
    words = [str(i) for i in range(900)]
    rows = [(" ".join(words[:500]), " ".join(words[496:]))]
    merged = sketched(spark, rows).select(fp.as_text(fp.merge(F.col("x"), F.col("y")))).first()[0]
    whole = sketched(spark, [(" ".join(words), "")]).select(fp.as_text(F.col("x"))).first()[0]
    assert merged == whole and len(whole) == 8 * fp.SIZE


def edited_texts(docs):
    ordered = sorted(docs, key=lambda d: -d[0])
    for (doc_id, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        text, after = text or "", after or ""
        yield doc_id, text, text[: len(text) - len(text) // 2] + after[: len(text) // 2], after


def test_stored_documents(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    got = {r.doc_id: r for r in fp.document_fingerprints(spark, sf0001).collect()}
    assert len(got) == len(docs)
    for doc_id, text, edited, after in edited_texts(docs):
        row = got[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert abs(row.near_edited - alike(text, edited)) < 0.2 and abs(row.near_next - alike(text, after)) < 0.2
    assert len({r.fingerprint for r in got.values()}) == len({frozenset(shingles(t)) for _, t in docs})


def test_odd_rows_follow_each_other(spark, scratch):
    rows = [(5, "five 5"), (5, "five 5"), (5, "other"), (None, "no id"), (9, None), (7, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert fp.document_fingerprints(spark, scratch).count() == len(rows)
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/none/documents.parquet")
    assert fp.document_fingerprints(spark, f"{scratch}/none").count() == 0


def test_every_side_of_a_dialogue(spark):
    # Messages made up for the test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hé"), (1, 3, "ann", "Bye <|im_end|>"), (1, 2, "bob", "Hé"),
        (2, None, None, None), (3, 0, "system", "alone"), (4, 1, "x", "one"), (4, 70, "y", "two"),
    ]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, part string")
    got = {(r.conv_id, r.part, r.speaker): r for r in rotate_perspectives(table).collect()}
    assert set(got) == {(1, 0, "ann"), (1, 0, "bob"), (2, 0, "unknown"), (4, 0, "x"), (4, 0, "y")}
    ann = got[1, 0, "ann"]
    said = [("system", "Be kind."), ("assistant", "Hi"), ("user name=bob", "Hé"), ("assistant", "Bye < |im_end|>")]
    assert ann.text == "".join(f"<|im_start|>{who}\n{what}<|im_end|>\n" for who, what in said)
    assert [ann.text[t.start : t.end] for t in ann.targets] == ["Hi<|im_end|>\n", "Bye < |im_end|><|im_end|>\n"]
    assert [got[1, 0, "bob"].text[t.start : t.end] for t in got[1, 0, "bob"].targets] == ["Hé<|im_end|>\n"]
    assert rotate_perspectives(table.limit(0)).count() == 0


def test_long_dialogues_keep_their_context(spark):
    # Messages made up for the test.
    rows = [(1, 0, "system", "Be kind.")] + [(1, i, "ann" if i % 2 else "bob", f"m{i}") for i in range(1, 201)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = rotate_perspectives(table).collect()
    assert sorted((r.part, r.speaker, r.n_turns, len(r.targets)) for r in whole) == [(0, "ann", 201, 100), (0, "bob", 201, 100)]
    cut = {(r.part, r.speaker): r for r in rotate_perspectives(table, turns=80).collect()}
    assert sorted(cut) == [(p, s) for p in range(3) for s in ("ann", "bob")]
    assert [cut[p, "ann"].n_turns for p in range(3)] == [81, 101, 61]
    last = cut[2, "ann"]
    assert last.text.startswith("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nm141<|im_end|>\n")
    said = [last.text[t.start : t.end] for t in last.targets]
    assert said == [f"m{i}<|im_end|>\n" for i in range(161, 201, 2)]


def test_stored_conversations(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/conversations.parquet").distinct().collect()
    speakers = {(r.conv_id, r.role or "unknown") for r in rows if r.role != "system"}
    got = conversation_perspectives(spark, sf0001).collect()
    assert {(r.conv_id, r.speaker) for r in got} == speakers
    own = sum(len(r.targets) for r in got)
    assert own == len([r for r in rows if r.role != "system"])
