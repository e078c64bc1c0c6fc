"""Near-duplicate documents by MinHash with tensored banding, links confirmed on full shingle sets.

Documents are linked when the Jaccard similarity of their sets of five-word
shingles reaches a threshold; linked documents form groups.

1. One pass over the texts gives each document the identity of its shingle set
   and 60 minhashes.  Equal sets go on as one.
2. The minhashes form two small collections of bands of three.  A table key
   combines a band of the first collection with one of the second, so 2 x 10
   bands serve 100 tables.  Only bands that occur in two sets at least are
   combined, which leaves nothing of most documents.
3. In small buckets every set is compared with all others, in large ones with a
   hub, the set that shares most tables with others (the original among its
   edited copies).  The work is linear in a bucket's size.
4. Candidate pairs that differ in more shingles than similar sets do are
   discarded without reading their texts; the others are confirmed on the full
   sets of both.  Groups are the connected components of the confirmed links.
5. In large buckets similar sets may still be apart.  Those sets meet by their
   shingles: two similar sets have one in common among the rarest of each, so no
   pair is missed however large the bucket.  Shingles that occur in one group
   only link nothing new and are left out, and with them nearly all of a set
   that has much text of its own.

Set identities have 64 bits: among n different sets, two are taken for equal
with probability n * n / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import sqrt
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trestle.llm.carried import carry, restored
from trestle.llm.words import LOWER_SPACED_WORDS, scramble, seeds, shingle_sets, word_slices
from trestle.operators.graph import connected_components
from trestle.session import reliable_checkpoint
from trestle.sources.tables import table_path

PERCENT = 85
BANDS = 10
ROWS = 3
SMALL = 12
CLASSES = 1024
# Texts are found by a broadcast list up to this many (16 bytes each), by a shuffle beyond.
FEW = 1_000_000


def _identity(shingles: np.ndarray) -> int:
    """A signed 64-bit number that stands for the set."""
    return int(scramble(np.array([scramble(shingles + np.uint64(len(shingles))).sum()], np.uint64)).view(np.int64)[0])


def _minhashes(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` minhashes of 32 bits for each non-empty set."""
    every = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = np.zeros((len(sets), count), np.int32)
    for i, (factor, shift) in enumerate(zip(seeds(count, 7) | np.uint64(1), seeds(count, 8), strict=True)):
        least = scramble(np.minimum.reduceat((every ^ shift) * factor, starts))
        values[:, i] = (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return values


def _parities(sets: list[np.ndarray]) -> np.ndarray:
    """For each set a row of ``CLASSES`` bits: whether it has an odd number of the shingles of that class.

    A shingle that only one of two sets has changes one bit, so the sets
    differ in at least as many shingles as their rows in bits.
    """
    rows = []
    for at in range(0, len(sets), 256):
        some = sets[at : at + 256]
        classes = np.concatenate(some) % np.uint64(CLASSES)
        own = np.repeat(np.arange(len(some)), [len(s) for s in some]) * CLASSES + classes.astype(np.int64)
        odd = np.bincount(own, minlength=len(some) * CLASSES) & 1
        rows.append(np.packbits(odd.astype(bool)).view(np.int64).reshape(len(some), -1))
    return np.concatenate(rows)


def shingle_signatures(docs: DataFrame, count: int = 2 * BANDS * ROWS) -> DataFrame:
    """Per document ``row`` (a hash of id and text), ``n_shingles``, ``set_id``, ``minhashes`` and ``parities`` (null without words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column("text"), LOWER_SPACED_WORDS):
                sets = shingle_sets(part)
                full = [i for i, s in enumerate(sets) if len(s)]
                some = [sets[i] for i in full]
                values = dict(zip(full, _minhashes(some, count), strict=True)) if full else {}
                parities = dict(zip(full, _parities(some), strict=True)) if full else {}
                columns = {
                    "doc_id": batch.column("doc_id").slice(part.row, len(sets)),
                    "row": batch.column("row").slice(part.row, len(sets)),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_id": pa.array([_identity(s) if len(s) else None for s in sets], pa.int64()),
                    "minhashes": pa.array([values.get(i) for i in range(len(sets))], pa.list_(pa.int32())),
                    "parities": pa.array([parities.get(i) for i in range(len(sets))], pa.list_(pa.int64())),
                }
                yield pa.RecordBatch.from_pydict(columns)

    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    return docs.mapInArrow(run, "doc_id long, row long, n_shingles long, set_id long, minhashes array<int>, parities array<long>")


def _buckets(sets: DataFrame) -> DataFrame:
    """Sets that share a band of each collection with others: ``set_id``, ``hubs`` of its large buckets, ``keys`` of small ones.

    Equal buckets count once.
    """
    bands = F.transform(F.sequence(F.lit(0), F.lit(2 * BANDS - 1)), lambda i: F.xxhash64(F.slice("minhashes", i * ROWS + 1, ROWS)))
    band = sets.select("set_id", F.posexplode(bands).alias("band", "value"))
    shared = band.groupBy("band", "value").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").drop("sets")
    hits = band.join(shared, ["band", "value"]).groupBy("set_id")
    side = lambda test: F.collect_list(F.when(test, F.struct("band", "value")))
    hits = hits.agg(side(F.col("band") < BANDS).alias("a"), side(F.col("band") >= BANDS).alias("b"))
    hits = hits.withColumn("weight", F.size("a") * F.size("b"))
    keys = hits.select("set_id", "weight", F.explode("a").alias("a"), "b").select("set_id", "weight", "a", F.explode("b").alias("b"))
    keys = keys.select("set_id", "weight", F.xxhash64("a", "b").alias("key"))
    buckets = keys.groupBy("key").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("set_id")).alias("members"), F.max(F.struct("weight", "set_id")).alias("hub")
    )
    buckets = buckets.where("size > 1").groupBy("size", "members").agg(F.min("key").alias("key"), F.max("hub.set_id").alias("hub"))
    large = F.col("size") > SMALL
    mine = keys.join(buckets.drop("members"), "key").groupBy("set_id")
    return mine.agg(F.collect_set(F.when(large, F.col("hub"))).alias("hubs"), F.collect_list(F.when(~large, F.col("key"))).alias("keys"))


def _candidates(buckets: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of sets to compare: each with its hubs, and with all others in small buckets."""
    small = buckets.select("set_id", F.explode("keys").alias("key"))
    others = small.select(F.col("set_id").alias("other"), "key")
    pairs = small.join(others, "key").where("set_id < other").select("set_id", "other")
    pairs = pairs.union(buckets.select("set_id", F.explode("hubs").alias("other")).where("set_id <> other"))
    return pairs.select(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")).distinct()


def _unsettled(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """``set_id`` and ``root`` of the sets whose large buckets hold other groups than their own."""
    crowded = buckets.where("size(hubs) > 0").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    crowded = crowded.select("set_id", F.coalesce("root", "set_id").alias("root"), F.explode("hubs").alias("hub"))
    mixed = crowded.groupBy("hub").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    return crowded.join(mixed, "hub", "left_semi").select("set_id", "root").distinct()


def _near(percent: int, one: str, other: str, total: Column) -> Column:
    """False if the two columns of parities show that sets of ``total`` shingles together aren't similar enough."""
    bits = [F.bit_count(F.col(one)[i].bitwiseXOR(F.col(other)[i])) for i in range(CLASSES // 64)]
    return (100 + percent) * reduce(add, bits) <= (100 - percent) * total


def _sharing_rare_shingles(sets: DataFrame, docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of ``sets`` (``set_id``, ``root``, ``parities``) of different groups; no pair that is similar enough is missing.

    Of n shingles similar sets share at least ``percent``.  So if both put
    their shingles in the same order, they share one of the first
    n - n * percent / 100 + 1.  Those that no other group has come first and
    need no comparison, then the rarest.  From the first one that two sets
    share, each must have as many left as similar sets of their sizes share;
    copies that were each edited in other places don't.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column("text"), LOWER_SPACED_WORDS):
                found = shingle_sets(part)
                sizes = np.array([len(s) for s in found])
                rows = pa.array(np.repeat(np.arange(len(found)) + part.row, sizes))
                columns = {k: batch.column(k).take(rows) for k in ("set_id", "root")}
                columns |= {"n": pa.array(np.repeat(sizes, sizes)), "shingle": pa.array(np.concatenate(found).view(np.int64))}
                yield pa.RecordBatch.from_pydict(columns)

    texts = _texts(sets.select("set_id"), docs, members).join(sets.drop("parities"), "set_id").select("set_id", "root", "text")
    every = texts.mapInArrow(run, "set_id long, root long, n long, shingle long")
    same = Window.partitionBy("shingle")
    every = every.select("*", F.min("root").over(same).alias("least"), F.max("root").over(same).alias("most"), F.count(F.lit(1)).over(same).alias("sets"))
    shared = every.where("least < most").groupBy("set_id").agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("shared"))
    first = F.size("shared") + 1 - F.ceil(F.col("n") * percent / 100).cast("int")
    shared = shared.where(first > 0).join(sets, "set_id")
    shared = shared.select("set_id", "root", "n", "parities", F.size("shared").alias("m"), F.posexplode(F.slice("shared", 1, first)).alias("at", "s"))
    shared = reliable_checkpoint(shared.select("set_id", "root", "n", "parities", (F.col("m") - F.col("at")).alias("left"), F.col("s.shingle").alias("shingle")))
    # The largest group of a shingle meets the others, but not itself.
    groups = shared.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("sets")).groupBy("shingle")
    groups = groups.agg(F.max(F.struct("sets", "root"))["root"].alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    fewer = shared.join(groups.drop("groups"), "shingle").where("root <> main").drop("main")
    others = shared.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("set_id", "root", "n", "parities", "left")])
    total = F.col("n") + F.col("other_n")
    enough = ((100 + percent) * F.least("left", "other_left") >= percent * total) & _near(percent, "parities", "other_parities", total)
    pairs = fewer.join(others, "shingle").where((F.col("root") != F.col("other_root")) & enough)
    return pairs.select(F.least("set_id", "other_set_id").alias("a"), F.greatest("set_id", "other_set_id").alias("b")).distinct()


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that differ in few parities, and have about as many minhashes in common as similar sets do.

    Texts that share a passage and little else are left out without reading
    them.  Parities lose no pair that is similar enough, but tell long texts
    apart badly; minhashes do that, and lose fewer than one in a million.
    """
    share, count = percent / 100, 2 * BANDS * ROWS
    least = count * share - 5.5 * sqrt(count * share * (1 - share))
    left, right = (sets.select(*[F.col(c).alias(f"{k}_{c}") for c in sets.columns]).withColumnRenamed(f"{k}_set_id", k) for k in "ab")
    same = F.zip_with("a_minhashes", "b_minhashes", lambda x, y: (x == y).cast("int"))
    both = pairs.join(left, "a").join(right, "b")
    both = both.where(_near(percent, "a_parities", "b_parities", F.col("a_n_shingles") + F.col("b_n_shingles")))
    return both.where(F.aggregate(same, F.lit(0), lambda total, one: total + one) >= least).select("a", "b")


def _texts(wanted: DataFrame, docs: DataFrame, members: DataFrame) -> DataFrame:
    """``text`` of one document for each wanted ``set_id``."""
    wanted = reliable_checkpoint(members.join(wanted, "set_id").select("set_id", "row"))
    few = wanted.count() <= FEW
    texts = docs.select("text", F.xxhash64("doc_id", "text").alias("row"))
    return texts.join(F.broadcast(wanted) if few else wanted, "row").dropDuplicates(["row"]).drop("row")


def _confirm(pairs: DataFrame, docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    texts = _texts(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), docs, members)
    left, right = (texts.select(F.col("set_id").alias(k), F.col("text").alias(f"{k}_text")) for k in "ab")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: dict[int, np.ndarray] = {}
        for batch in batches:
            ids = {k: batch.column(k).to_pylist() for k in "ab"}
            sets = {k: {} for k in "ab"}
            for k in "ab":
                first = {v: i for i, v in reversed([*enumerate(ids[k])])}
                known = {v: last[v] for v in first if v in last}
                new = pa.array([i for v, i in first.items() if v not in known], pa.int64())
                found = [s for part in word_slices(batch.column(f"{k}_text").take(new), LOWER_SPACED_WORDS) for s in shingle_sets(part)]
                sets[k] = known | dict(zip([ids[k][i] for i in new.to_pylist()], found, strict=True))
            last = {v: s for k in "ab" for v, s in sets[k].items() if v == ids[k][-1]} if ids["a"] else {}
            similar = []
            for a, b in zip(ids["a"], ids["b"], strict=True):
                x, y = sets["a"][a], sets["b"][b]
                both = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").mapInArrow(run, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``row``, ``n_shingles``, ``component_id`` and ``kept`` per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` of the row's group and ``kept``
    marks the rows that have it.  Texts without words (null, empty, white
    space) are linked with nothing.  Repeated rows fall into one group; a group
    in which no row has an id has none either, and its rows are kept.
    """
    docs = docs.select("doc_id", "text")
    signed = reliable_checkpoint(shingle_signatures(docs))
    full = signed.where("set_id is not null")
    members = full.groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.min("row").alias("row"))
    sets = full.select("set_id", "n_shingles", "minhashes", "parities").dropDuplicates(["set_id"])
    buckets = reliable_checkpoint(_buckets(sets))
    links = _confirm(reliable_checkpoint(_likely(_candidates(buckets), sets, percent)), docs, members, percent)
    roots = connected_components(links)
    unsettled = reliable_checkpoint(_unsettled(buckets, roots).join(sets.select("set_id", "parities"), "set_id"))
    apart = _sharing_rare_shingles(unsettled, docs, members, percent)
    more = _confirm(reliable_checkpoint(_likely(apart, sets, percent)), docs, members, percent)
    # Only whole groups are linked now, so the groups stand for their members.
    for side in "ab":
        more = more.join(roots.withColumnRenamed("node", side), side, "left").withColumn(side, F.coalesce("root", side)).drop("root")
    joined = connected_components(more).select(F.col("node").alias("root"), F.col("root").alias("top"))
    placed = members.join(roots, members["set_id"] == roots["node"], "left")
    placed = placed.select("set_id", "first_id", F.coalesce("root", "set_id").alias("root")).join(joined, "root", "left")
    placed = placed.select("set_id", "first_id", F.coalesce("top", "root").alias("root"))
    groups = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(groups, "root").select("set_id", "component_id")
    result = signed.drop("minhashes", "parities").join(groups, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select(
        "doc_id", "row", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def remove_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One document of each group, with its own columns; texts without words all stay.

    Of rows that repeat both id and text, one is kept.
    """
    words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = carry(docs, "doc_id", "text")
    kept = near_duplicate_groups(docs, percent).where("kept and n_shingles > 0").select("row")
    worded = rows.where(words).withColumn("row", F.xxhash64("doc_id", "text"))
    one = worded.join(kept, "row", "left_semi").dropDuplicates(["row"]).drop("row")
    return restored(one.union(rows.where(~words)), docs)


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    groups = near_duplicate_groups(spark.read.parquet(table_path(source_dir, "documents")))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
