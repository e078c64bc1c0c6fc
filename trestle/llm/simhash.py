"""Near-duplicate documents by SimHash, with pairs discarded by their distances to reference fingerprints.

A fingerprint has 64 bits; each is the majority vote of the hashes of all
four-word shingles.  Fingerprints that differ in a few bits are linked, and
linked documents form groups.

1. One pass over the texts gives the fingerprints.  Equal ones go on as one.
2. The 64 bits are cut into six blocks.  Where at most four bits differ, two
   blocks at least are equal, so each fingerprint enters a bucket for each of
   the 15 pairs of blocks and meets all its partners in one of them.
3. The distances of each fingerprint to 16 fixed reference fingerprints are
   worked out once.  If two fingerprints differ in d bits, none of these
   distances differ by more than d; all other pairs are discarded, and only the
   rest are compared bit by bit.
4. Within a bucket, each fingerprint looks for partners only among those that
   nothing has reached yet.  Of a large family of copies the first member
   reaches nearly all others, so the work doesn't grow with the square of its
   size, and each fingerprint adds one link at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.llm.groups import whole_groups
from trestle.llm.words import seeds
from trestle.operators.graph import connected_components
from trestle.session import reliable_checkpoint
from trestle.sources.tables import table_path

WORDS = 4
SEED = 42
BITS = 4
# First bit and width of each block; with BITS differences two of six blocks stay equal.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
REFERENCES = seeds(16, 21)
SLICE = 1 << 16
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str | None) -> int:
    """Bits set in over half of the 64-bit XXH64 values of the text's shingles, repeats included.

    Words are separated by ASCII white space and compared without regard to
    the case of A to Z.  A text with fewer than four words is one shingle; one
    without words has fingerprint 0.
    """
    import xxhash

    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - WORDS + 1)
    votes = np.zeros(64, np.int64)
    for first in range(0, count, SLICE):
        some = slice(first, min(first + SLICE, count))
        cuts = zip(starts[some].tolist(), ends[len(words) - count :][some].tolist(), strict=True)
        hashes = np.array([digest(line[a:b], SEED) for a, b in cuts], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit number) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py()) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(found.view(np.int64))})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def _partners(marks: np.ndarray, distances: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Places of fingerprints and, for each, of those that it is the first to reach."""
    apart = np.arange(len(marks))
    while len(apart) > 1:
        reached, apart = [int(apart[0])], apart[1:]
        while reached and len(apart):
            one = reached.pop()
            near = (np.abs(distances[:, apart] - distances[:, one : one + 1]) <= bits).all(axis=0)
            near[near] = np.bitwise_count(marks[apart[near]] ^ marks[one]) <= bits
            if near.any():
                yield one, apart[near]
                reached.extend(apart[near].tolist())
                apart = apart[~near]


def links(distinct: DataFrame, bits: int = BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints that connect all that differ in ``bits`` bits or fewer (at most 4).

    ``distinct`` holds each ``fingerprint`` once.  Two fingerprints are
    connected by these pairs exactly if they are by all similar pairs.
    """
    if not 0 <= bits <= BITS:
        raise ValueError(f"up to {BITS} bits may differ")
    part = [F.shiftrightunsigned("fingerprint", first).bitwiseAND((1 << width) - 1) for first, width in BLOCKS]
    keys = [F.lit(n << 22) + part[i] * 2048 + part[j] for n, (i, j) in enumerate(combinations(range(len(BLOCKS)), 2))]
    dealt = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("bucket"))
    dealt = dealt.repartition("bucket").sortWithinPartitions("bucket")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "bucket"):
            marks = table["fingerprint"].to_numpy().view(np.uint64)
            distances = np.stack([np.bitwise_count(marks ^ r).astype(np.int8) for r in REFERENCES])
            found = []
            for group in np.flatnonzero(np.diff(bounds) > 1).tolist():
                a, b = bounds[group], bounds[group + 1]
                found += [(a + one, a + others) for one, others in _partners(marks[a:b], distances[:, a:b], bits)]
            if found:
                left = np.repeat([one for one, _ in found], [len(others) for _, others in found])
                right = np.concatenate([others for _, others in found])
                yield pa.RecordBatch.from_pydict({k: pa.array(marks[v].view(np.int64)) for k, v in (("a", left), ("b", right))})

    return dealt.mapInArrow(run, "a long, b long")


def simhash_groups(docs: DataFrame, bits: int = BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to.  Null and
    empty texts have fingerprint 0 and are linked like any other; repeated rows
    fall into one group; a group in which no row has an id has none either.
    """
    marked = reliable_checkpoint(fingerprints(docs))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(links(distinct.select("fingerprint"), bits))
    placed = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
    placed = placed.select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    groups = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(groups, "root").select("fingerprint", "component_id")
    joined = marked.join(groups, "fingerprint")
    return joined.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of all stored documents with similar fingerprints."""
    return simhash_groups(spark.read.parquet(table_path(source_dir, "documents")))
