"""Groups of near duplicates equal those of a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from corpus_pipeline import drop_near_duplicates
from trestle.llm import near_duplicates
from trestle.llm.near_duplicates import connected_components, document_groups, near_duplicate_groups, remove_near_duplicates


def compare(rows):
    """Direct version: compares all pairs of different texts."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append(frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset())
    root = list(range(len(rows)))

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for i, a in enumerate(sets):
        for j in range(i):
            if a and min(len(a), len(sets[j])) * 100 >= 85 * max(len(a), len(sets[j])):
                both = len(a & sets[j])
                if 100 * both >= 85 * (len(a) + len(sets[j]) - both):
                    root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((d, len(s), least[find(i)], d == least[find(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True)))


def edited(words, pick, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"new{pick.random()}"
    return " ".join(words)


def test_groups_of_edited_copies(spark):
    # Texts made up for the test: originals and copies with more and more edits.
    pick = random.Random(2)
    rows = []
    for copies in (1, 3, 40, 150):
        words = [f"w{pick.randrange(5000)}" for _ in range(150)]
        rows += [(len(rows) + i, edited(words, pick, pick.randrange(6) if i else 0)) for i in range(copies)]
    rows += [(900, "Short text"), (901, "short  TEXT"), (902, "short texts"), (903, ""), (904, None), (905, " \n"), (906, "")]
    pick.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, set_id int")
    got = near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id", "kept").collect()
    want = compare(rows)
    assert sorted(map(tuple, got)) == want
    kept = remove_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [w[0] for w in want if w[3]]


def test_copies_of_copies(spark):
    # Texts made up for the test: each copy lacks a few words of an earlier one, so some resemble no hub.
    pick = random.Random(55)
    texts = [[f"f55w{i}" for i in range(150)]]
    while len(texts) < 100:
        words = list(pick.choice(texts))
        at = pick.randrange(len(words) - 8)
        del words[at : at + pick.randrange(1, 8)]
        if len(words) > 60:
            texts.append(words)
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.select("doc_id", "n_shingles", "component_id", "kept").collect())) == compare(rows)


def test_corpus_keeps_one_of_looser_copies(spark):
    # Texts made up for the test: 86 of 106 shingles are the same.
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:90] + [f"new{i}" for i in range(10)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()] == [1]


def test_repeated_rows_and_missing_ids(spark):
    # Texts made up for the test.
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "quite another text"), (None, "A b c d e f"), (None, "no id at all"), (2, None), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicate_groups(docs).collect()
    assert [r.component_id for r in got if r.doc_id is None and r.n_shingles == 2] == [1]
    kept = sorted(str(tuple(r)) for r in remove_near_duplicates(docs).collect())
    assert kept == sorted(map(str, [*rows[1:3], *rows[4:]]))
    assert near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [2, 40])
def test_components_of_chains_and_stars(spark, size):
    links = [(i + 1, i) for i in range(size)] + [(100 + i, 200) for i in range(size)] + [(5000, 5000)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 0 for i in range(1, size + 1)} | {i: 100 for i in [*range(101, 100 + size), 200]}
    assert {k: v for k, v in got.items() if k != v} == want


def test_stored_documents(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    assert sorted(map(tuple, document_groups(spark, sf0001).collect())) == compare(rows)


def test_one_link_between_crowded_groups(spark):
    # Texts made up for the test: beginnings of one text, long ones and short ones, of which only two are similar enough.
    rows = []
    for name in (110, 119, 127, 154):
        words = [f"f{name}w{i}" for i in range(218)]
        rows += [(name * 1000 + i, " ".join(words[: n + 4])) for i, n in enumerate([*range(156, 171), *range(200, 215)])]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted(map(tuple, got.select("doc_id", "n_shingles", "component_id", "kept").collect()))
    assert got == compare(rows) and sum(kept for *_, kept in got) == 4


def test_copies_edited_in_different_places(spark, monkeypatch):
    # Texts made up for the test: copies of one text in which up to nine words give way to one of a few others.
    pick = random.Random(9)
    words, others = [f"w{i}" for i in range(150)], ["one", "two", "three"]
    texts = [{pick.randrange(150): pick.choice(others) for _ in range(pick.randrange(10))} for _ in range(400)]
    rows = [(i, " ".join(edits.get(k, word) for k, word in enumerate(words))) for i, edits in enumerate(texts)]
    confirm, compared = near_duplicates._confirm, []
    monkeypatch.setattr(near_duplicates, "_confirm", lambda pairs, *more: compared.append(pairs.count()) or confirm(pairs, *more))
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.select("doc_id", "n_shingles", "component_id", "kept").collect())) == compare(rows)
    assert sum(compared) < 4 * len(rows), compared
