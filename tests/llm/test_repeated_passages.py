"""Repeated passages go exactly where a direct count of all word runs says so."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest

from trestle.llm.repeated_passages import _cut, document_passages, remove_repeated_passages
from trestle.session import shared_dir


def compare(rows, length):
    """Direct version: counts every run of every text."""
    cut = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    runs = Counter(tuple(w[i : i + length]) for w in cut for i in range(len(w) - length + 1))
    for (doc_id, _), words in zip(rows, cut, strict=True):
        gone = {k for i in range(len(words) - length + 1) if runs[tuple(words[i : i + length])] > 1 for k in range(i, i + length)}
        kept = [w for k, w in enumerate(words) if k not in gone]
        yield doc_id, len(words), len(gone), " ".join(kept)


@pytest.mark.parametrize("length", [3, 12, 35])
def test_made_up_passages(spark, length):
    # Texts made up for the test: few different words, so that many runs repeat.
    pick = random.Random(length)
    letters = "ab" if length > 3 else "abcdefghij"
    rows = [(i, " ".join(pick.choice(letters) for _ in range(pick.randrange(60)))) for i in range(40)]
    passage = "\n".join(f"é{i}" for i in range(50))
    rows += [(50, f"one {passage}\t two"), (51, f"{passage} three"), (52, f" {passage}  {passage} "), (53, None), (54, ""), (55, " \n")]
    rows += [(56, "x " * 200), (57, "twice " + passage[:90]), (57, "other"), (None, "no id"), (58, passage), (58, passage)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, start int")
    result = remove_repeated_passages(docs, length)
    got = sorted(str((r.doc_id, r._words, r._removed, " ".join(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")))) for r in result.collect())
    assert got == sorted(map(str, compare(rows, length)))
    assert result.columns == ["doc_id", "text", "start", "_words", "_removed"]
    assert remove_repeated_passages(docs.limit(0), length).count() == 0


def test_untouched_texts_keep_their_spacing(spark):
    text = " a  b\n\nc " * 3 + "d"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()} == {1: text, 2: None}


def test_stored_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    want = [(d, n, gone, sha256(kept.encode()).hexdigest()) for d, n, gone, kept in compare(rows, 35)]
    assert sorted(map(tuple, document_passages(spark, sf001).collect())) == sorted(want)
    assert sum(w[2] for w in want) > 1000


def test_intermediate_runs_are_not_kept(spark):
    # Texts made up for the test: the second begins with the first.
    text = " ".join(f"w{i}" for i in range(80))
    folder = Path(shared_dir(spark).removeprefix("file:")) / "trestle"
    before = set(folder.glob("*"))
    result = remove_repeated_passages(spark.createDataFrame([(1, text), (2, f"{text} end")], "doc_id long, text string"))
    assert not [p for p in set(folder.glob("*")) - before if p.name.startswith(("anchors-", "runs-"))]
    assert {r.doc_id: r._removed for r in result.collect()} == {1: 80, 2: 80}


def test_cut_texts_are_handed_on_in_parts():
    # Texts made up for the test: eight of half a megabyte in one batch.
    text = "word " * 100_000
    columns = {"doc_id": list(range(8)), "text": [text] * 8, "_starts": pa.array([[0]] + [None] * 7, pa.list_(pa.int64()))}
    batch = pa.RecordBatch.from_pydict(columns | {"_words": [0] * 8, "_removed": [0] * 8})
    parts = list(_cut(35)(iter([batch])))
    assert max(p.num_rows for p in parts) <= 2
    whole = pa.Table.from_batches(parts)
    assert whole["doc_id"].to_pylist() == list(range(8))
    assert whole["_removed"].to_pylist() == [35] + [0] * 7
