"""SimHash fingerprints and groups equal those of direct versions."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from trestle.llm.simhash import document_simhash_groups, fingerprint, links, simhash_groups


def direct_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i : i + 4]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def direct_groups(marks):
    """Smallest place that each fingerprint is connected to, by comparing all pairs."""
    root = list(range(len(marks)))

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for i, a in enumerate(marks):
        for j in range(i):
            if (a ^ marks[j]).bit_count() <= 4:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(marks))]


def test_fingerprint_of_odd_texts():
    # Made-up texts: none, blank, short, with other white space, with repeats, and very long.
    for text in (None, "", " \t\n", "One", "ONE two", "a b c d", "a b c d e", "É x y\vz É w", "a b " * 50, "Ab cd ef " * 70_000 + "end"):
        assert fingerprint(text) == direct_fingerprint(text)


def test_links_connect_all_similar_fingerprints(spark):
    pick = random.Random(5)
    flip = lambda mark, count: mark ^ sum(1 << b for b in pick.sample(range(64), count))
    marks = [0, (1 << 64) - 1, *(pick.getrandbits(64) for _ in range(300))]
    marks += [flip(m, n) for m in marks[:60] for n in (3, 4, 5, 6)]
    centre, chain = pick.getrandbits(64), [pick.getrandbits(64)]
    # A large family around one fingerprint, and a chain in which only neighbours are similar.
    marks += [flip(centre, pick.randrange(1, 8)) for _ in range(800)]
    for _ in range(40):
        chain.append(flip(chain[-1], 4))
    marks = sorted({*marks, *chain})
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    found = links(spark.createDataFrame([(signed(m),) for m in marks], "fingerprint long")).collect()
    place = {signed(m): i for i, m in enumerate(marks)}
    assert all((marks[place[r.a]] ^ marks[place[r.b]]).bit_count() <= 4 for r in found)
    joined = list(range(len(marks)))
    for _ in range(len(marks)):
        before = list(joined)
        for r in found:
            joined[place[r.a]] = joined[place[r.b]] = min(joined[place[r.a]], joined[place[r.b]])
        if joined == before:
            break
    assert joined == direct_groups(marks)
    with pytest.raises(ValueError):
        links(spark.range(1).withColumnRenamed("id", "fingerprint"), bits=5)


def test_stored_documents_and_odd_rows(spark, sf0001, scratch):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    marks = [direct_fingerprint(t) for _, t in rows]
    least = {}
    groups = direct_groups(marks)
    for (doc_id, _), g in zip(rows, groups, strict=True):
        least[g] = min(least.get(g, doc_id), doc_id)
    want = sorted((d, f"{m:016x}", least[g]) for (d, _), m, g in zip(rows, marks, groups, strict=True))
    assert sorted(map(tuple, document_simhash_groups(spark, sf0001).collect())) == want
    # Made-up rows with nulls, repeats and columns named like the operator's own.
    odd = spark.createDataFrame(
        [(5, None, 1, 1), (4, "", 1, 1), (None, "same words here", 1, 1), (7, "same words here", 1, 1), (7, "same words here", 1, 1)],
        "doc_id long, text string, fingerprint int, bucket int",
    )
    found = [(r.doc_id, r.component_id) for r in simhash_groups(odd).collect()]
    assert sorted(found, key=str) == [(4, 4), (5, 4), (7, 7), (7, 7), (None, 7)]
    assert simhash_groups(odd.limit(0)).count() == 0
