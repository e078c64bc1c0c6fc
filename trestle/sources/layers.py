"""Stored layers: path-addressed tables, catalog publication, manifests.

A layer is a plain table at its path: any Spark reader finds its current rows
there.  Writing a layer replaces its rows and merges schemas: columns of the
earlier content that the new rows lack are kept, as NULL, so downstream readers
never lose a column between runs.  A column whose type changed is rejected
rather than silently coerced.

New rows are written completely before they take the earlier ones' place, so a
stopped write leaves the layer as it was, and a layer may be computed from
itself.  Nothing is deleted: earlier rows move to the folder ``_replaced``
beside the layer, which Spark's readers pass over, until someone clears it.
On object stores that have no rename, moving copies the files.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> StructType | None:
    """Schema of the table stored at ``path``, or None when nothing is there."""
    try:
        return read_layer(spark, path, fmt).schema
    except AnalysisException:
        return None


def evolve_schema(df: DataFrame, previous: StructType | None) -> DataFrame:
    """Add the columns of ``previous`` that ``df`` lacks, as typed NULLs."""
    if previous is None:
        return df
    current = {f.name: f.dataType for f in df.schema.fields}
    extra = []
    for f in previous.fields:
        if f.name in current:
            if current[f.name].simpleString() != f.dataType.simpleString():
                raise ValueError(
                    f"column {f.name!r} changes type from {f.dataType.simpleString()} "
                    f"to {current[f.name].simpleString()}"
                )
        else:
            extra.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select("*", *extra) if extra else df


def write_layer(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    merge_schema: bool = True,
    partition_by: list[str] | None = None,
) -> None:
    """Replace the rows stored at ``path``, keeping earlier columns as NULL.

    Delta tables, which keep their own history, are overwritten with schema merging.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    if merge_schema:
        df = evolve_schema(df, stored_schema(spark, path, fmt))
    writer = df.write.format(fmt).partitionBy(*partition_by or [])
    if fmt == "delta":
        writer.mode("overwrite").option("mergeSchema", "true").save(path)
        return
    staged = f"{path.rpartition('/')[0]}/_staged/{uuid.uuid4().hex}"
    writer.save(staged)
    put_in_place(spark, staged, path)


def put_in_place(spark: SparkSession, staged: str, path: str) -> None:
    """Move the folder ``staged`` to ``path``; what is there moves to ``_replaced`` beside it."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    aside = jvm.org.apache.hadoop.fs.Path(f"{path.rpartition('/')[0]}/_replaced/{uuid.uuid4().hex}")
    files.mkdirs(target.getParent())
    if files.exists(target):
        files.mkdirs(aside)
        _move(files, target, jvm.org.apache.hadoop.fs.Path(aside, target.getName()))
    _move(files, jvm.org.apache.hadoop.fs.Path(staged), target)
    spark.catalog.refreshByPath(path)


def _move(files, source, target) -> None:
    if not files.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The current rows of the layer at ``path``."""
    return spark.read.format(fmt).load(path)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame to SQL as a session view; returns it unchanged."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, database: str, table: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Save ``df`` as catalog table ``database.table`` stored at ``path``; returns it read back by name.

    Creates the database when absent.  Publishing again replaces the rows, also
    with other columns or at another path.  A table of that name whose files
    belong to the catalog is refused, since replacing it would delete them.
    """
    spark, name, quoted_name = df.sparkSession, f"{database}.{table}", f"`{database}`.`{table}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    published = spark.catalog.tableExists(name)
    if published and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} exists and its files belong to the catalog")
    write_layer(df, path, fmt, merge_schema=False)
    if published and spark.table(quoted_name).dtypes == df.dtypes:
        # Readers find a table at any time.
        spark.sql(f"ALTER TABLE {quoted_name} SET LOCATION '{path}'")
    else:
        if published:
            # Only the catalog entry goes; the files of an external table stay.
            spark.sql(f"DROP TABLE {quoted_name}")
        spark.catalog.createTable(name, path=path, source=fmt)
    spark.catalog.refreshTable(name)
    return spark.table(quoted_name)


def write_batch(df: DataFrame, table: str, batch: int | str, column: str = "batch") -> None:
    """Store one batch as partition ``column=batch`` of the table at ``table``; a replay replaces it."""
    write_layer(df, f"{table.rstrip('/')}/{column}={batch}", merge_schema=False)


def write_batches(df: DataFrame, table: str, column: str) -> None:
    """Store rows as one partition for each value of ``column``, in ascending order; a replay replaces them.

    All partitions are written in one job.  A stop leaves the earlier ones in
    place, so a later run can go on from the last one stored.
    """
    spark, table = df.sparkSession, table.rstrip("/")
    staged = f"{table}/_staged/{uuid.uuid4().hex}"
    df.write.partitionBy(column).parquet(staged)
    for name in _children(spark, staged):
        if name.startswith(f"{column}="):
            put_in_place(spark, f"{staged}/{name}", f"{table}/{name}")


def stored_batches(spark: SparkSession, table: str, column: str) -> list[str]:
    """The values of ``column`` that have a stored partition, in ascending order."""
    return [n.partition("=")[2] for n in _children(spark, table) if n.startswith(f"{column}=")]


def _children(spark: SparkSession, folder: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in files.listStatus(path)) if files.exists(path) else []


def read_batches(spark: SparkSession, table: str, like: DataFrame, column: str = "batch") -> DataFrame:
    """The rows of all batches with the columns of ``like``; none before the first batch.

    Batches stored before a column was added have NULL there.
    """
    names = [f"`{f.name}`" for f in like.schema.fields]
    try:
        stored = spark.read.schema(StructType([*like.schema.fields, StructField(column, StringType())])).parquet(table)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], like.schema)
    return stored.select(*names)


def layer_manifest(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One row per non-empty data file of a stored layer: name, bytes, rows.

    Only file metadata columns are projected, so the scan reads no data
    columns; each task counts the rows of its own file splits and one small
    aggregation combines them.
    """
    meta = read_layer(spark, path, fmt).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
    )
    return meta.groupBy("file_name", "file_size").agg(F.count(F.lit(1)).alias("rows"))
