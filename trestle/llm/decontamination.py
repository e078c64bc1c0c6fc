"""Find benchmark passages in documents with one Aho-Corasick automaton.

Texts are lower-cased (A-Z) and cut into words of letters, digits and bytes
outside ASCII.  A benchmark item's windows are its runs of ``length`` words; a
shorter item is one window.  All windows form one automaton, which reads each
document's words once; its matches are mapped back to word places of the
original text.

The benchmark is a given set of bounded size.  It is sent to the workers in
blocks of at most ``block_windows`` windows; each further block is one more
pass in the same task, so memory stays bounded for a benchmark of any size.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.llm.carried import carry, restored
from trestle.sources.tables import table_path

LENGTH = 10
BLOCK_WINDOWS = 50_000
_WORD_BYTES = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum())
_NORMAL = bytes(b if b in _WORD_BYTES else 32 for b in bytes(range(256)).lower())


def normal_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; none for null."""
    return (text or "").encode().translate(_NORMAL).split()


def windows_of(text: str | None, length: int = LENGTH) -> set[bytes]:
    """An item's windows, each framed by blanks so that it matches whole words only."""
    words = normal_words(text)
    count = max(1, len(words) - length + 1) if words else 0
    return {b" " + b" ".join(words[i : i + length]) + b" " for i in range(count)}


def _blocks(benchmark: DataFrame, length: int, most: int) -> Iterator[dict[bytes, set]]:
    """Windows with their items, at most about ``most`` of them at a time."""
    block: dict[bytes, set] = {}
    for item_id, text in benchmark.select("item_id", "text").distinct().toLocalIterator():
        for window in windows_of(text, length):
            block.setdefault(window, set()).add(item_id)
        if len(block) >= most:
            yield block
            block = {}
    yield block


_AUTOMATA: dict[str, object] = {}


def _automaton(name: str, shared) -> object:
    """The worker's automaton of a block, built once."""
    import ahocorasick

    if name not in _AUTOMATA:
        _AUTOMATA.clear()
        automaton = ahocorasick.Automaton()
        for window, items in shared.value.items():
            automaton.add_word(window.decode("latin-1"), (len(window), tuple(items)))
        if shared.value:
            automaton.make_automaton()
        _AUTOMATA[name] = automaton
    return _AUTOMATA[name]


def matches(text: str | None, automaton) -> tuple[int, list[int], set]:
    """Number of words, the word range of each match, and the items matched."""
    words = normal_words(text)
    if not words or not len(automaton):
        return len(words), [], set()
    line = " " + b" ".join(words).decode("latin-1") + " "
    found = [(end, size, ids) for end, (size, ids) in automaton.iter(line)]
    if not found:
        return len(words), [], set()
    blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    ends = np.array([f[0] for f in found])
    first = np.searchsorted(blanks, ends - np.array([f[1] for f in found]) + 1)
    spans = np.stack([first, np.searchsorted(blanks, ends)], axis=1)
    return len(words), spans.ravel().tolist(), set().union(*(f[2] for f in found))


def _scan(shared):
    """Add a block's matches to the columns ``_spans`` (word ranges) and ``_items``."""
    name = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(name, shared)
        for batch in batches:
            found = [matches(text.as_py(), automaton) for text in batch.column("text")]
            spans = [a + f[1] for a, f in zip(batch.column("_spans").to_pylist(), found, strict=True)]
            items = [a + sorted(f[2] - {*a}, key=str) for a, f in zip(batch.column("_items").to_pylist(), found, strict=True)]
            new = {"_words": [f[0] for f in found], "_spans": spans, "_items": items}
            columns = [
                pa.array(new[n], batch.schema.field(n).type) if n in new else batch.column(n) for n in batch.schema.names
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return run


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, length: int = LENGTH, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """``docs`` with ``_words`` (their number), ``_spans`` and ``_items``.

    ``_spans`` lists first and next-to-last word of each occurrence of a
    window, one after the other; ``_items`` the ids of the items found.  All
    columns of ``docs`` stay.  Null and empty texts have no words and match
    nothing, nor do items without words; an item that stands twice in the
    benchmark counts once.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    marked = docs.select(
        "*",
        F.lit(0).cast("long").alias("_words"),
        F.array().cast("array<long>").alias("_spans"),
        F.array().cast(f"array<{item_type}>").alias("_items"),
    )
    for block in _blocks(benchmark, length, block_windows):
        marked = marked.mapInArrow(_scan(docs.sparkSession.sparkContext.broadcast(block)), marked.schema)
    return marked


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents in which no window of the benchmark occurs, with their own columns."""
    marked = mark_contamination(carry(docs, "text"), benchmark, length)
    return restored(marked.where(F.size("_spans") == 0).drop("_words", "_spans", "_items"), docs)


def contamination_report(docs: DataFrame, benchmark: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document how many words lie in benchmark windows and which items they come from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit, digests = [], []
            for spans, items in zip(batch.column("_spans").to_pylist(), batch.column("_items").to_pylist(), strict=True):
                last = total = 0
                for first, end in sorted(zip(spans[::2], spans[1::2], strict=True)):
                    total += max(0, end - max(first, last))
                    last = max(last, end)
                hit.append(total)
                digests.append(hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest())
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_words": batch.column("_words"),
                "n_hit": pa.array(hit, pa.int64()),
                "n_items": pa.array([len(i) for i in batch.column("_items").to_pylist()], pa.int64()),
                "items_sha256": digests,
                "contaminated": [n > 0 for n in hit],
            }
            yield pa.RecordBatch.from_pydict(columns)

    marked = mark_contamination(docs.select("doc_id", "text"), benchmark, length).drop("text")
    return marked.mapInArrow(
        run, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
    )


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in every stored document."""
    docs, benchmark = (spark.read.parquet(table_path(source_dir, name)) for name in ("documents", "benchmark"))
    return contamination_report(docs, benchmark)
