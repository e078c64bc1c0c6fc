"""From raw documents to token ids for training a language model.

Each stage gets what the one before it kept, and its result is stored before
the next one starts, so a lost executor never costs more than a stage.
``run`` applies all of them to the ``documents`` table of a folder that also
holds ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.llm.chunked_encoding import encode_documents
from trestle.llm.decontamination import remove_contaminated
from trestle.llm.encoder import tokenizer_file
from trestle.llm.near_duplicates import remove_near_duplicates
from trestle.llm.repeated_passages import remove_repeated_passages
from trestle.llm.toxicity import remove_toxic, train_toxicity
from trestle.session import new_shared_folder
from trestle.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a classifier fitted to the stored labels calls toxic.

    Null and empty texts count as empty and are scored like others; repeated rows get equal scores.
    """
    return remove_toxic(docs, train_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose shingles are the same to 80 percent or more.

    Null and empty texts all stay; of repeated rows one does.
    """
    return remove_near_duplicates(docs, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages that occur more than once out of the texts; ``n_chars``, if there is one, follows.

    All rows stay, and nulls stay null.  Repeated rows count as repeated passages.
    """
    cut = remove_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return cut.select(docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark; null and empty texts hold none."""
    return remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text and what they decode to; a null text has none, and repeated rows stay."""
    return encode_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each one's rows are stored in the session's shared folder."""
    path = table_path(sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage(spark, spark.read.parquet(path), sf_dir)
        path = new_shared_folder(spark, name.replace(" ", "-"))
        docs.write.parquet(path)
    return spark.read.parquet(path)
