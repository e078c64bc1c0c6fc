"""Document fingerprints: bottom-k sketches of word shingles, as column expressions.

A sketch holds the ``SIZE`` smallest distinct hashes of a text's five-word
shingles.  Sketches of a text's parts merge into that of all their shingles,
and two sketches estimate resemblance, containment and distinct counts without
the texts.  Everything here runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trestle.session import reliable_checkpoint
from trestle.sources.tables import table_path

SIZE = 128
WORDS = 5
_SPAN = float(2**32)


def word_hashes(text: Column) -> Column:
    """Hash of each word of a text; none for null."""
    words = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def sketch(hashes: Column, size: int = SIZE) -> Column:
    """The ``size`` smallest shingle hashes, ascending, from a column of ``word_hashes``.

    Fewer than five words make one shingle, no words an empty sketch.  Give a
    named column, not an expression, so that the words are hashed once.
    """
    count = F.greatest(F.size(hashes) - (WORDS - 1), F.least(F.size(hashes), F.lit(1)))
    runs = F.arrays_zip(*[F.slice(hashes, i + 1, count).alias(f"w{i}") for i in range(WORDS)])
    shingles = F.transform(runs, lambda run: F.xxhash64(run).bitwiseAND(F.lit(0xFFFFFFFF)).cast("long") - F.lit(2**31))
    return F.slice(F.sort_array(F.array_distinct(F.transform(shingles, lambda h: h.cast("int")))), 1, size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """Sketch of all shingles that either sketch was made from."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated Jaccard similarity, 0 to 1; two empty sketches are alike."""
    union = merge(a, b, size)
    common = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, 1.0).otherwise(common / F.size(union)).cast("double")


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    kth = F.get(a, F.lit(size - 1)).cast("double") + F.lit(_SPAN / 2 + 1)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) * _SPAN / kth)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of a's shingles that b has as well; null when a has none."""
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) > 0, F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """The sketch as hexadecimal text, eight digits a hash; equal sketches only are equal."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def next_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row``, ``next_row`` and ``half``: for each document the one after it by descending ``doc_id``.

    The last is followed by the first.  ``row`` is a hash of id and text, so
    rows that repeat another share its successor; equal ids follow by that
    hash, and null ids come last.  ``half`` is half of the text's code points,
    rounded down.  Only ids are sorted: rows find their successor within a
    range of ids, and one row a range links it to the next.
    """
    ids = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.floor(F.length(F.coalesce("text", F.lit(""))) / 2).cast("int").alias("half"))
    order = (F.col("doc_id").desc_nulls_last(), F.col("row"))
    ranged = reliable_checkpoint(ids.distinct().repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    ranged = ranged.withColumn("next_row", F.lead("row").over(Window.partitionBy("part").orderBy(*order)))
    first = F.min_by("row", F.struct((-F.coalesce("doc_id", F.lit(-(2**62)))).alias("d"), "row"))
    # One row a range: a window over them all is small.
    parts = ranged.groupBy("part").agg(first.alias("first"))
    every = Window.partitionBy(F.lit(0)).orderBy("part")
    whole = every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = parts.select("part", F.coalesce(F.lead("first").over(every), F.first("first").over(whole)).alias("after"))
    linked = ranged.join(parts, "part")
    return linked.select("doc_id", "row", F.coalesce("next_row", "after").alias("next_row"), "half")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every stored text and of its edited copy, and how alike they are.

    The edited copy has the text's last half replaced by as much from the start
    of the next document.
    """
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    follows = reliable_checkpoint(next_documents(docs))
    # Both joins read the same rows by the same key, so texts are shuffled once.
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    donors = texts.join(follows.select("doc_id", F.col("row").alias("to"), F.col("next_row").alias("row"), "half"), "row")
    start = F.substring("text", F.lit(1), F.col("half")).alias("start")
    donors = donors.select("doc_id", "to", word_hashes(F.col("text")).alias("words"), start, "half")
    donors = donors.select("doc_id", "to", sketch(F.col("words")).alias("next"), "start", "half").dropDuplicates(["to"])
    both = texts.join(donors, texts["row"] == donors["to"])
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - F.col("half")), "start")
    both = both.select("doc_id", "text", edited.alias("edited"), "next")
    both = both.select("*", word_hashes(F.col("text")).alias("w"), word_hashes(F.col("edited")).alias("e"))
    both = both.select("*", sketch(F.col("w")).alias("own"), sketch(F.col("e")).alias("changed"))
    return both.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        resemblance(F.col("own"), F.col("next")).alias("near_next"),
    )
