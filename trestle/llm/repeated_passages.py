"""Remove passages that occur more than once in a corpus.

Every run of ``length`` successive words that also starts anywhere else, in
the same document or another, is removed wherever it stands.

All of a run's copies contain the same rarest-looking eight words, picked by
smallest hash.  These anchors, one in about fifteen words, are counted first.
Only runs around anchors that occur twice are then hashed and counted, so most
text takes part in no comparison.  Both counts combine within tasks before the
shuffle, so a passage that stands in a third of all documents meets in no
single task.  Hashes have 64 bits: two different runs among n are taken for
equal with probability n * n / 2**65.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.llm.carried import carry, restored
from trestle.llm.words import SPACED_WORDS, WordSlice, concatenated_ranges, runs_of, word_slices
from trestle.session import stored_table, temporary_tables
from trestle.sources.tables import table_path

LENGTH = 35
ANCHOR = 8
_PLACE = np.uint64((1 << 24) - 1)


def _anchored(part: WordSlice, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start (word number in the slice) of each run of ``length`` words, the place of its anchor, and all anchor hashes."""
    starts = concatenated_ranges(part.first[:-1], part.first[1:] - length + 1)
    hashes = runs_of(part.hashes, min(ANCHOR, length), stream=20)
    if not len(starts):
        return starts, starts, hashes
    least = (hashes & ~_PLACE) | (np.arange(len(hashes), dtype=np.uint64) & _PLACE)
    span, width = length - min(ANCHOR, length) + 1, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    place = starts + ((least[starts] & _PLACE).astype(np.int64) - starts & int(_PLACE))
    return starts, place, hashes


def _anchors(length: int):
    """Anchor hashes of each text, one for each place where an anchor stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column("text"), SPACED_WORDS):
                _, place, hashes = _anchored(part, length)
                place = np.unique(place)
                cuts = np.searchsorted(place, part.first)
                found = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(hashes[place].view(np.int64)))
                yield pa.RecordBatch.from_pydict({"_row": batch.column("_row").slice(part.row, len(found)), "anchors": found})

    return run


def _runs(length: int):
    """Hash and start of each run whose anchor is among the text's repeated ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeated = batch.column("anchors")
            for part in word_slices(batch.column("text"), SPACED_WORDS):
                starts, place, hashes = _anchored(part, length)
                wanted = pc.list_flatten(repeated.slice(part.row, len(part.first) - 1)).to_numpy(zero_copy_only=False)
                chosen = starts[np.isin(hashes[place].view(np.int64), wanted)]
                text = np.searchsorted(part.first, chosen, side="right") - 1
                columns = {
                    "number": batch.column("number").take(pa.array(text + part.row)),
                    "start": pa.array(chosen - part.first[text], pa.int64()),
                    "run": pa.array(runs_of(part.hashes, length, stream=21)[chosen].view(np.int64)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _cut(length: int):
    """Take the words of repeated runs out of each text; spacing elsewhere stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [n for n in batch.schema.names if n not in ("_starts", "_row")]
            column, starts = batch.column("text"), batch.column("_starts")
            # A batch may hold thousands of long texts, so each part is handed on as soon as it is cut.
            for part in word_slices(column, SPACED_WORDS):
                texts, words, removed = [], [], []
                for i, (a, b) in enumerate(zip(part.first.tolist(), part.first[1:].tolist(), strict=False)):
                    row, gone = part.row + i, np.zeros(b - a + 1, np.int64)
                    words.append(b - a)
                    if not starts[row].is_valid:
                        texts.append(column[row].as_py())
                        removed.append(0)
                        continue
                    at = starts[row].values.to_numpy()
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + length, -1)
                    gone = np.cumsum(gone[:-1]) > 0
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                    begin, stop = part.start[a:b], int(part.end[b - 1])
                    last, pieces = int(begin[0]), []
                    for first, end in edges.reshape(-1, 2).tolist():
                        pieces.append(part.data[last : begin[first]].tobytes())
                        last = int(begin[end]) if end < b - a else stop
                    pieces.append(part.data[last:stop].tobytes())
                    texts.append(b"".join(pieces).decode())
                    removed.append(int(gone.sum()))
                new = {"text": pa.array(texts, pa.string()), "_words": pa.array(words, pa.int64()), "_removed": pa.array(removed, pa.int64())}
                rows = batch.slice(part.row, len(texts))
                yield pa.RecordBatch.from_arrays([new[n].cast(rows.schema.field(n).type) if n in new else rows.column(n) for n in names], names)

    return run


def _repeated_starts(texts: DataFrame, length: int, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``_row`` of each text that holds repeated runs, and their ``_starts``."""
    # Runs name their text by a small number, which takes less space than its hash.
    anchors = texts.mapInArrow(_anchors(length), "_row long, anchors array<long>").withColumn("number", F.monotonically_increasing_id())
    anchors = stored(anchors, "anchors")
    numbers = anchors.groupBy("_row").agg(F.min("number").alias("number"))
    each = anchors.select("_row", "number", F.explode("anchors").alias("anchor"))
    repeated = each.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    wanted = each.join(repeated, "anchor").groupBy("_row").agg(F.min("number").alias("number"), F.collect_set("anchor").alias("anchors"))
    runs = stored(texts.join(wanted, "_row").mapInArrow(_runs(length), "number long, start long, run long"), "runs")
    twice = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("run")
    starts = runs.join(twice, "run").groupBy("number").agg(F.collect_set("start").alias("_starts"))
    return starts.join(numbers, "number").select("_row", "_starts")


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` without repeated passages, and with ``_words`` and ``_removed`` (word counts before).

    All rows and columns stay; a text may become empty.  A null text stays
    null and has no words.  A row that repeats another counts as a second
    occurrence, so a copied text of ``length`` words or more goes from both.
    """
    keyed = carry(docs, "doc_id", "text").withColumn("_row", F.xxhash64("doc_id", "text"))
    texts = keyed.select("_row", "text").where(F.length("text") >= 2 * length - 1)
    # Anchors and runs take as much space as the texts, so they go before the texts are dealt out again.
    with temporary_tables(docs.sparkSession) as stored:
        starts = stored_table(_repeated_starts(texts, length, stored), "repeated-starts")
    marked = keyed.join(starts, "_row", "left").select(*keyed.columns, "_starts")
    counted = marked.select("*", F.lit(0).cast("long").alias("_words"), F.lit(0).cast("long").alias("_removed"))
    return restored(counted.mapInArrow(_cut(length), counted.drop("_starts", "_row").schema), docs, "_words", "_removed")


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every stored document repeats, and a digest of the words that stay."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    kept = F.array_join(F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != ""), " ")
    return remove_repeated_passages(docs).select(
        "doc_id", F.col("_words").alias("n_words"), F.col("_removed").alias("n_removed"), F.sha2(kept, 256).alias("kept_sha256")
    )
