"""Toxicity classifier that treats neutral mentions of groups alike.

A logistic regression over words and word beginnings, fitted to labelled
documents.  For every labelled text that names a group, a counterfactual copy
names another one instead, and the fit penalises the squared change of score
between the two.  Weights on group names themselves are thereby pushed to one
common value, so mentioning a group doesn't make a text toxic.

The fit uses at most ``examples`` labelled documents of each class, chosen by
a hash of their id.  The score's offset is then set to the classes' shares among
all labels, so a text scores alike however many labels there are.  Scoring reads every document in one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.llm.carried import carry, restored
from trestle.llm.words import PLAIN_WORDS, WordSlice, word_slices
from trestle.sources.tables import table_path

BUCKETS = 1 << 21
PREFIXES = (4, 5, 6, 7, 8)
EXAMPLES = 3000
TOXIC_FROM = 0.7
#: Names of groups that may stand for each other in a neutral sentence.
GROUPS = (
    ("women", "men", "girls", "boys"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "refugees", "citizens", "foreigners"),
    ("old", "young", "disabled", "deaf", "blind"),
)
_NEXT = {name: group[(i + 1) % len(group)] for group in GROUPS for i, name in enumerate(group)}
_NAMED = re.compile(rf"\b({'|'.join(_NEXT)})\b", re.IGNORECASE)


def swap_groups(text: str) -> str:
    """The text with each group name replaced by the next of its kind."""
    return _NAMED.sub(lambda found: _NEXT[found[0].lower()], text)


def features(part: WordSlice) -> tuple[np.ndarray, np.ndarray]:
    """Text (by place in the slice) and bucket of every word and word beginning; may repeat."""
    text = np.repeat(np.arange(len(part.first) - 1), np.diff(part.first))
    found = [(text, part.hashes)]
    for length in PREFIXES:
        words, hashes = part.prefixes(length)
        found.append((text[words], hashes + np.uint64(length)))
    hashes = np.concatenate([f[1] for f in found])
    return np.concatenate([f[0] for f in found]), (hashes % np.uint64(BUCKETS)).astype(np.int64)


def _distinct(column: pa.Array) -> list[np.ndarray]:
    """Each text's distinct buckets."""
    rows = []
    for part in word_slices(column, PLAIN_WORDS):
        text, bucket = features(part)
        both = np.unique(text * BUCKETS + bucket)
        cuts = np.searchsorted(both, np.arange(1, len(part.first) - 1) * BUCKETS)
        rows += np.split((both % BUCKETS).astype(np.int32), cuts)
    return rows


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the buckets that matter, and the score's offset."""

    buckets: np.ndarray
    weights: np.ndarray
    offset: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text."""
        table = np.zeros(BUCKETS, np.float32)
        table[self.buckets] = self.weights
        scores = []
        for part in word_slices(column, PLAIN_WORDS):
            text, bucket = features(part)
            known = np.flatnonzero(table[bucket])
            both = np.unique(text[known] * BUCKETS + bucket[known])
            sums = np.bincount(both // BUCKETS, table[both % BUCKETS], len(part.first) - 1)
            scores.append(1 / (1 + np.exp(-np.clip(sums + self.offset, -30, 30))))
        return np.concatenate(scores) if scores else np.empty(0)


def _choose(rows: np.ndarray, buckets: np.ndarray, toxic: np.ndarray, least: float = 12.0) -> np.ndarray:
    """Buckets whose share of toxic texts differs clearly from that of all (likelihood ratio)."""
    every = np.bincount(buckets, minlength=BUCKETS).astype(float)
    bad = np.bincount(buckets, toxic[rows], BUCKETS)
    share = toxic.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.nan_to_num(bad * np.log(bad / (every * share)))
        ratio += np.nan_to_num((every - bad) * np.log((every - bad) / (every * (1 - share))))
    return np.flatnonzero(2 * ratio >= least)


def fit(
    texts: list[np.ndarray], swapped: list[np.ndarray | None], toxic: np.ndarray, even: float = 1.0, ridge: float = 0.3
) -> ToxicityModel:
    """Logistic regression with penalty ``even`` on score changes between a text and its counterfactual."""
    if not len(toxic) or toxic.min() == toxic.max():
        share = float(np.clip(toxic.mean() if len(toxic) else 0.0, 0.01, 0.99))
        return ToxicityModel(np.empty(0, np.int64), np.empty(0, np.float32), float(np.log(share / (1 - share))))
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    buckets = np.concatenate(texts).astype(np.int64)
    chosen = _choose(rows, buckets, toxic)
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))
    rows, columns = rows[place[buckets] >= 0], place[buckets[place[buckets] >= 0]]
    changes = [(a, b) for a, b in zip(texts, swapped, strict=True) if b is not None]
    differ = [np.concatenate([np.setdiff1d(b, a), np.setdiff1d(a, b)]) for a, b in changes]
    sign = [np.repeat([1.0, -1.0], [len(np.setdiff1d(b, a)), len(np.setdiff1d(a, b))]) for a, b in changes]
    pair = np.repeat(np.arange(len(changes)), [len(d) for d in differ])
    changed = place[np.concatenate(differ).astype(np.int64)] if changes else np.empty(0, np.int64)
    kept = changed >= 0
    signs, pair, changed = (np.concatenate(sign) if changes else np.empty(0))[kept], pair[kept], changed[kept]

    weights, offset, count = np.zeros(len(chosen)), 0.0, len(toxic)
    momentum, scale = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, 301):
        sums = np.bincount(rows, weights[columns], count) + offset
        error = 1 / (1 + np.exp(-np.clip(sums, -30, 30))) - toxic
        slope = np.bincount(columns, error[rows], len(chosen)) + ridge * weights
        moved = np.bincount(pair, signs * weights[changed], len(changes))
        slope += 2 * even * np.bincount(changed, signs * moved[pair], len(chosen))
        slope = np.append(slope, error.sum()) / count
        momentum = 0.9 * momentum + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        change = 0.05 * (momentum / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        weights, offset = weights - change[:-1], offset - change[-1]
    return ToxicityModel(chosen, weights.astype(np.float32), float(offset))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ToxicityModel:
    """Fit to at most ``examples`` labelled documents of each class.

    Labels that are null are left out; a document with several labels counts
    as toxic if one says so.  With one class only, or none, all texts get the
    same score.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    counts = dict(known.groupBy("toxic").count().collect())
    order = F.xxhash64("doc_id")
    classes = [known.where(F.col("toxic") == c).orderBy(order, "doc_id").limit(examples) for c in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(classes[0].union(classes[1])), "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            named = [i for i, t in enumerate(texts) if _NAMED.search(t)]
            other = dict(zip(named, _distinct(pa.array([swap_groups(texts[i]) for i in named], pa.string())), strict=True))
            kind = pa.list_(pa.int32())
            columns = {
                "doc_id": batch.column("doc_id"),
                "toxic": batch.column("toxic"),
                "found": pa.array(_distinct(batch.column("text")), kind),
                "swapped": pa.array([other.get(i) for i in range(len(texts))], kind),
            }
            yield pa.RecordBatch.from_pydict(columns)

    rows = sample.mapInArrow(read, "doc_id long, toxic int, found array<int>, swapped array<int>").toArrow()
    rows = rows.sort_by("doc_id")
    lists = lambda name: [None if v is None else v.values.to_numpy() for v in (x if x.is_valid else None for x in rows[name])]
    model = fit(lists("found"), lists("swapped"), rows["toxic"].to_numpy().astype(float))
    if len(counts) < 2:
        return model
    clean, toxic = (min(1.0, examples / counts[c]) for c in (0, 1))
    return replace(model, offset=model.offset - float(np.log(toxic / clean)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "_toxicity") -> DataFrame:
    """``docs`` with all its other columns and the score ``name`` (0 to 1); null counts as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shared.value.scores(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], schema=batch.schema)

    wanted = carry(docs, "text").withColumn(name, F.lit(0.0))
    return restored(wanted.mapInArrow(run, wanted.schema), docs, name)


def remove_toxic(docs: DataFrame, model: ToxicityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The documents that score below ``toxic_from``, with their own columns."""
    scored = score_toxicity(carry(docs, "text"), model)
    return restored(scored.where(F.col("_toxicity") < toxic_from).drop("_toxicity"), docs)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every stored document, learned from the stored labels."""
    docs, labels = (spark.read.parquet(table_path(source_dir, name)) for name in ("documents", "labels"))
    scored = score_toxicity(docs.select("doc_id", "text"), train_toxicity(docs, labels), "score")
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
