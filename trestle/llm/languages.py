"""Language of texts by unigram pieces, summed over all ways to cut a word into pieces.

Each language has a probability for every piece of a public vocabulary.  A
word's probability in a language is the sum, over all segmentations into
pieces, of the product of their probabilities; the forward algorithm adds them
up without listing them.  A text's language is the one that makes its words
most likely.

Piece probabilities are learned by expectation maximisation from the words of
at most ``documents`` labelled texts per language.  Prediction reads every
text once, without a shuffle.
"""

from __future__ import annotations

import base64
import os
import string
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trestle.llm.carried import carry, restored
from trestle.llm.words import WordRule, WordSlice, scan_words, word_slices
from trestle.sources.tables import table_path

DOCUMENTS = 400
ROUNDS = 4
# Longer words, as in scripts without spaces, are read in stretches of so many bytes.
LONGEST_WORD = 40
TOGETHER = 20_000
UNKNOWN = "und"
LETTERS = WordRule.of(bytes(b for b in range(128) if not chr(b).isalpha()), lower=True)


def vocabulary(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> list[bytes]:
    """Pieces of letters in a public rank file (lines of base64 and rank), lower-cased; every single byte among them."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        pieces = {base64.b64decode(line.split()[0]).strip().lower() for line in file if line.strip()}
    every = {bytes([b]) for b in range(256)}
    return sorted(every | {p for p in pieces if p and LETTERS.inside[list(p)].all()})


def _piece_hashes(pieces: list[bytes]) -> np.ndarray:
    """Hash of each piece, wherever it may stand in a word."""
    ends = np.cumsum([len(p) for p in pieces])
    part = scan_words(np.frombuffer(b"".join(pieces), np.uint8), np.array([0, ends[-1]]), LETTERS)
    sizes = np.array([len(p) for p in pieces])
    return part.between(ends - sizes, ends)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted piece hashes and, by language, the probability of each piece."""

    languages: list[str]
    hashes: np.ndarray
    probabilities: np.ndarray
    #: Bytes of the longest piece.
    longest: int

    def places(self, part: WordSlice, start: np.ndarray, length: int) -> np.ndarray:
        """Number of the piece that stands at ``start``; the number of pieces if none does."""
        wanted = part.between(start, start + length)
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        return np.where(self.hashes[at] == wanted, at, len(self.hashes))


def _lattice(model: LanguageModel, part: WordSlice, start: np.ndarray, sizes: np.ndarray):
    """Pieces in the words at ``start``, sorted by descending size: (end, length, words, piece numbers)."""
    for end in range(1, int(sizes[0]) + 1 if len(sizes) else 1):
        words = int(np.searchsorted(-sizes, -end, side="right"))
        for length in range(1, min(end, model.longest) + 1):
            yield end, length, words, model.places(part, start[:words] + end - length, length)


def forward(model: LanguageModel, part: WordSlice, start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language; ``sizes`` (bytes) must descend."""
    table = np.vstack([model.probabilities, np.zeros(len(model.languages))])
    sums = np.zeros((int(sizes[0]) + 1 if len(sizes) else 1, len(start), len(model.languages)))
    sums[0] = 1
    for end, length, words, pieces in _lattice(model, part, start, sizes):
        sums[end, :words] += sums[end - length, :words] * table[pieces]
    return np.log(np.maximum(sums[sizes, np.arange(len(start))], 1e-300))


def learn(words: dict[str, dict[bytes, int]], pieces: list[bytes], rounds: int = ROUNDS) -> LanguageModel:
    """Piece probabilities from word counts by language."""
    hashes = _piece_hashes(pieces)
    order = np.argsort(hashes)
    languages = sorted(words)
    lengths = np.array([len(p) for p in pieces])[order]
    # Short pieces first get more weight, so that every word can be cut.
    first = np.repeat((0.2 ** lengths / (0.2 ** lengths).sum())[:, None], len(languages), axis=1)
    longest = int(lengths.max(initial=0))
    model = LanguageModel(languages, hashes[order], first, longest)
    every = sorted({w for counts in words.values() for w in counts}, key=lambda w: (-len(w), w))
    counts = np.array([[words[k].get(w, 0) for k in languages] for w in every], float)
    for _ in range(rounds if every else 0):
        expected = np.zeros((len(pieces) + 1, len(languages)))
        for at in range(0, len(every), TOGETHER):
            some = every[at : at + TOGETHER]
            # Stretches of long words may cut characters, so they are no texts.
            line = np.frombuffer(b" ".join(some), np.uint8)
            part = scan_words(line, np.array([0, len(line)]), LETTERS)
            _expect(model, part, counts[at : at + TOGETHER], expected)
        smoothed = expected[:-1] + 0.01
        model = LanguageModel(languages, model.hashes, smoothed / smoothed.sum(axis=0), longest)
    return model


def _expect(model: LanguageModel, part: WordSlice, counts: np.ndarray, expected: np.ndarray) -> None:
    """Add how often each piece is used, over all segmentations of all words."""
    start, sizes = part.start, part.end - part.start
    table = np.vstack([model.probabilities, np.zeros(len(model.languages))])
    lattice = list(_lattice(model, part, start, sizes))
    ahead = np.zeros((int(sizes[0]) + 1, len(start), len(model.languages)))
    back = np.zeros_like(ahead)
    ahead[0] = 1
    for end, length, words, pieces in lattice:
        ahead[end, :words] += ahead[end - length, :words] * table[pieces]
    every = np.arange(len(start))
    back[sizes, every] = 1
    share = counts / np.maximum(ahead[sizes, every], 1e-300)
    for end, length, words, pieces in reversed(lattice):
        use = back[end, :words] * table[pieces]
        back[end - length, :words] += use
        use = use * ahead[end - length, :words] * share[:words]
        for k in range(len(model.languages)):
            expected[:, k] += np.bincount(pieces, use[:, k], len(expected))


def held_out(doc_id: Column) -> Column:
    """Documents whose language is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_languages(docs: DataFrame, pieces: list[bytes], documents: int = DOCUMENTS) -> LanguageModel:
    """Learn from ``documents`` labelled texts of each language, chosen by a hash of their id."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    # Few texts are ranked: those whose hash is low enough for twice as many as wanted.
    sizes = known.groupBy(F.col("lang").alias("_lang")).agg(F.count(F.lit(1)).alias("_texts"))
    share = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("_row"))
    likely = known.join(F.broadcast(sizes), F.col("lang") == F.col("_lang")).where(share * F.col("_texts") <= 2 * documents)
    chosen = likely.select("lang", "doc_id", F.xxhash64("doc_id", "text").alias("_row")).withColumn("_rank", rank)
    chosen = chosen.where(F.col("_rank") <= documents).select("lang", "_row").distinct()
    texts = known.select("text", F.xxhash64("doc_id", "text").alias("_row")).join(F.broadcast(chosen), "_row")
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = texts.select("lang", F.explode(F.regexp_extract_all(lower, F.lit(r"[a-z\x{80}-\x{10FFFF}]+"), F.lit(0))).alias("word"))
    found: dict[str, dict[bytes, int]] = {}
    for lang, word, count in words.groupBy("lang", "word").agg(F.count(F.lit(1))).toLocalIterator():
        counts, letters = found.setdefault(lang, Counter()), word.encode()
        for at in range(0, len(letters), LONGEST_WORD):
            counts[letters[at : at + LONGEST_WORD]] += count
    return learn(found, pieces)


class _Scorer:
    """Sums word scores by text; words met before are looked up."""

    def __init__(self, model: LanguageModel, remembered: int = 400_000) -> None:
        self.model, self.remembered = model, remembered
        self.hashes, self.scores = np.empty(0, np.uint64), np.empty((0, len(model.languages)))

    def add(self, part: WordSlice) -> np.ndarray:
        hashes, first, place = np.unique(part.hashes, return_index=True, return_inverse=True)
        scores = np.zeros((len(hashes), len(self.model.languages)))
        known = np.zeros(len(hashes), bool)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            known = self.hashes[at] == hashes
            scores[known] = self.scores[at[known]]
        new = np.flatnonzero(~known)
        scores[new] = self._words(part, part.start[first[new]], part.end[first[new]])
        if len(self.hashes) > self.remembered:
            self.hashes, self.scores = self.hashes[:0], self.scores[:0]
        together = np.concatenate([self.hashes, hashes[new]])
        order = np.argsort(together, kind="stable")
        self.hashes, self.scores = together[order], np.concatenate([self.scores, scores[new]])[order]
        text = np.repeat(np.arange(len(part.first) - 1), np.diff(part.first))
        every = scores[place]
        return np.stack([np.bincount(text, every[:, k], len(part.first) - 1) for k in range(every.shape[1])], axis=1)

    def _words(self, part: WordSlice, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Long words are scored in stretches of ``LONGEST_WORD`` bytes, so all of a text counts."""
        counts = -(-(end - start) // LONGEST_WORD)
        word = np.repeat(np.arange(len(start)), counts)
        begin = start[word] + (np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)) * LONGEST_WORD
        sizes = np.minimum(end[word] - begin, LONGEST_WORD)
        result = np.zeros((len(start), len(self.model.languages)))
        order = np.argsort(-sizes, kind="stable")
        for at in range(0, len(order), TOGETHER):
            some = order[at : at + TOGETHER]
            np.add.at(result, word[some], forward(self.model, part, begin[some], sizes[some]))
        return result


_SCORERS: dict[str, _Scorer] = {}


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the winner among all languages.

    ``und`` with score 0 stands for texts that are null or have no letter, and
    for all texts if the model knows no language.  Ties go to the first name.
    Columns that ``docs`` has under these names are replaced.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _SCORERS:
            _SCORERS.clear()
            _SCORERS[name] = _Scorer(shared.value)
        scorer, languages = _SCORERS[name], np.array(shared.value.languages, object)
        for batch in batches:
            best, scores = [], []
            for part in word_slices(batch.column("text"), LETTERS):
                sums = scorer.add(part)
                best.append(languages[sums.argmax(axis=1)])
                scores.append(1 / np.exp(sums - sums.max(axis=1)[:, None]).sum(axis=1))
            new = [pa.array(np.concatenate(x) if x else [], k) for x, k in ((best, pa.string()), (scores, pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *new], schema=batch.schema)

    wanted = carry(docs, "text").withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    if not model.languages:
        return restored(wanted, docs, "lang_pred", "score")
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    scored = wanted.mapInArrow(run, wanted.schema)
    scored = scored.withColumns({
        "lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN), "score": F.when(letters, F.col("score")).otherwise(0.0)
    })
    return restored(scored, docs, "lang_pred", "score")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every stored document, learned from stored labels of documents that aren't held out."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text", "lang")
    predicted = predict_languages(docs.select("doc_id", "text"), train_languages(docs, vocabulary()))
    return predicted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
