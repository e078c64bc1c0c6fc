"""Encode and decode documents with reuse of the chunks they share.

Texts are cut where a rolling hash of the last bytes takes a chosen value, so
equal passages are cut alike wherever they stand.  A chunk met before in the
worker brings its ids along.  Tokens next to a cut may differ from those of the
whole text; therefore a chunk keeps ids only between its first and last sure
piece boundary, and each seam is encoded anew from the last sure boundary on
its left to the first on its right, over as many chunks as that takes.  The
ids equal those of the whole text exactly.

The work is one pass over the documents without a shuffle: every worker keeps
its own bounded store of chunks, so neither a lost executor nor a passage that
a third of all documents contain costs more than encoding it again elsewhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trestle.llm.encoder import CUT, TextEncoder, tokenizer_file
from trestle.llm.words import seeds, text_buffers
from trestle.sources.tables import table_path

WINDOW = 16
MEAN_CHUNK = 512
TEXTS_AT_ONCE = 64


def chunk_ends(data: np.ndarray, mean: int = MEAN_CHUNK, window: int = WINDOW) -> np.ndarray:
    """Ends of the chunks of one UTF-8 text, decided by the ``window`` bytes before each."""
    if len(data) <= window:
        return np.array([len(data)])
    table = seeds(256).astype(np.uint32)[data]
    rolling = np.zeros(len(data) - window + 1, np.uint32)
    for i in range(window):
        rolling = (rolling << np.uint32(1)) + table[i : i + len(rolling)]
    ends = np.flatnonzero((rolling >> np.uint32(7)) % np.uint32(mean) == 0) + window
    ends = ends[ends < len(data)]
    ends = ends[(data[ends] & 0xC0) != 0x80]
    return np.append(ends, len(data))


class ChunkStore:
    """Encodes texts chunk by chunk; keeps up to ``remembered`` chunks of earlier texts."""

    def __init__(self, encoder: TextEncoder, remembered: int = 40_000) -> None:
        self.encoder, self.remembered = encoder, remembered
        self.chunks: dict[bytes, tuple[str, bytes | None, str]] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of each UTF-8 text."""
        if len(self.chunks) > self.remembered:
            self.chunks.clear()
        plans, new = [], {}
        for text in texts:
            if self.encoder.has_added_token(text.decode()):
                plans.append(None)
                continue
            start, keys = 0, []
            for end in chunk_ends(np.frombuffer(text, np.uint8)).tolist():
                chunk = text[start:end]
                key = hashlib.blake2b(chunk, digest_size=16).digest()
                if key not in self.chunks:
                    new[key] = chunk
                keys.append(key)
                start = end
            plans.append(keys)
        self._learn(new)
        return self._join(texts, plans)

    def _learn(self, new: dict[bytes, bytes]) -> None:
        """Encode chunks between their first and last sure boundary."""
        cut, inner = [], []
        for key, chunk in new.items():
            text = chunk.decode()
            first = CUT.search(text)
            if first is None:
                self.chunks[key] = (text, None, "")
                continue
            last = text.rfind(" ")
            while not CUT.match(text, last):
                last = text.rfind(" ", 0, last)
            cut.append((key, text[: first.start()], text[last:]))
            inner.append(text[first.start() : last])
        for (key, head, tail), ids in zip(cut, self.encoder.encode(inner), strict=True):
            self.chunks[key] = (head, ids, tail)

    def _join(self, texts: list[bytes], plans: list[list[bytes] | None]) -> list[bytes]:
        """Put ids together; all seams of these texts are encoded at once."""
        layout, seams = [], []
        for text, keys in zip(texts, plans, strict=True):
            parts: list[bytes | int] = []
            if keys is None:
                parts.append(self.encoder.encode_whole([text.decode()])[0])
            else:
                seam = ""
                for head, ids, tail in map(self.chunks.__getitem__, keys):
                    seam += head
                    if ids is not None:
                        parts += [len(seams), ids]
                        seams.append(seam)
                        seam = tail
                parts.append(len(seams))
                seams.append(seam)
            layout.append(parts)
        mended = self.encoder.encode(seams)
        return [b"".join(mended[p] if isinstance(p, int) else p for p in parts) for parts in layout]


@lru_cache(maxsize=2)
def _shared_store(definition: str) -> ChunkStore:
    # Chunks take most of what is met again, so fewer words are kept beside them.
    return ChunkStore(TextEncoder(definition, remembered=250_000))


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Ids and decoded text of every document.

    Returns ``doc_id``, ``ids`` (binary: little-endian unsigned 32-bit) and
    ``decoded`` (what the tokenizer makes of all ids, special ones included).
    A null text counts as empty and has no ids; repeated rows stay repeated;
    other columns are left out.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _coder(docs.sparkSession, definition, digest=False), "doc_id long, ids binary, decoded string"
    )


def digest_encodings(docs: DataFrame, definition: str) -> DataFrame:
    """Per document the number of ids and SHA-256 of the ids and of the decoded text.

    The digests are taken where the document is encoded, so ids don't travel.
    Nulls and repeated rows are treated as by ``encode_documents``.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _coder(docs.sparkSession, definition, digest=True),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def _coder(spark: SparkSession, definition: str, digest: bool):
    shared = spark.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers are reused; what tasks of other operators took goes back first.
        pa.default_memory_pool().release_unused()
        store = _shared_store(shared.value)
        decode = store.encoder.tokenizer.decode
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            raw = data.tobytes()
            for row in range(0, batch.num_rows, TEXTS_AT_ONCE):
                bounds = offsets[row : row + TEXTS_AT_ONCE + 1].tolist()
                coded = store.encode([raw[a:b] for a, b in zip(bounds, bounds[1:], strict=False)])
                texts = [decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False) for ids in coded]
                doc_ids = batch.column(0).slice(row, len(coded))
                if digest:
                    columns = {
                        "n_tokens": pa.array([len(ids) // 4 for ids in coded], pa.int64()),
                        "ids_sha256": [hashlib.sha256(ids).hexdigest() for ids in coded],
                        "decoded_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in texts],
                    }
                else:
                    columns = {"ids": pa.array(coded, pa.binary()), "decoded": texts}
                yield pa.RecordBatch.from_pydict({"doc_id": doc_ids, **columns})

    return run


def document_encodings(spark: SparkSession, source_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Encoding digests of every stored document."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return digest_encodings(docs, tokenizer_file(tokenizer))
