"""Benchmark windows are found exactly where a direct comparison of words finds them."""

from __future__ import annotations

import re
from hashlib import sha256

from trestle.llm.decontamination import contamination_report, mark_contamination, remove_contaminated


def compare(docs, items, length=10):
    """Direct version: every window against every place of every document."""
    cut = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    windows = [(i, w[k : k + length]) for i, t in items for w in [cut(t)] for k in range(max(1, len(w) - length + 1)) if w]
    for doc_id, text in docs:
        words, hit, found = cut(text), set(), set()
        for size in {len(w) for _, w in windows}:
            runs = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}
            for item, window in windows:
                if tuple(window) in runs:
                    found.add(item)
                    at = [k for k in range(len(words) - size + 1) if words[k : k + size] == window]
                    hit.update(i for k in at for i in range(k, k + size))
        digest = sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        yield doc_id, len(words), len(hit), len(found), digest, bool(hit)


def test_made_up_passages(spark):
    # Passages made up for the test.
    line = " ".join(f"w{i}" for i in range(30))
    items = [(1, line), (2, "Short one"), (10, "short, ONE!"), (3, None), (4, "--"), (1, line), (5, "a " * 12)]
    docs = [
        (1, "start " + line.upper() + " end"), (2, "W1-w2.w3 w4 w5 w6 w7 w8 w9 w10 and w11"), (3, "a short one, shortone"),
        (4, None), (5, ""), (6, "a " * 25), (7, "naïve w3 w4 w5 w6 w7 w8 w9 w10 w11"), (1, "again"), (None, "short one"),
    ]
    d = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, item_id string")
    b = spark.createDataFrame(items, "item_id long, text string")
    want = sorted(map(str, compare(docs, {*items})))
    assert sorted(map(str, map(tuple, contamination_report(d, b).collect()))) == want
    small = mark_contamination(d, b, block_windows=3)
    assert {r.doc_id for r in small.where("size(_spans) > 0").collect()} == {1, 2, 3, 6, None}
    assert sorted(r.doc_id for r in remove_contaminated(d, b).collect()) == [1, 4, 5, 7]
    assert remove_contaminated(d, b).columns == d.columns
    assert remove_contaminated(d, b.limit(0)).count() == len(docs)
    assert contamination_report(d.limit(0), b).count() == 0


def test_stored_documents(spark, sf0001):
    docs, items = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "benchmark"))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    want = sorted(compare(rows, [(r.item_id, r.text) for r in items.collect()]))
    assert sorted(map(tuple, contamination_report(docs, items).collect())) == want
    assert any(w[-1] for w in want)
