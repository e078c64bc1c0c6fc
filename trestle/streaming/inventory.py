"""Structured Streaming jobs over arriving inventory submissions.

Every job reads the inventory as a file stream, keeps its progress in a
checkpoint folder under the job's storage root, and stores its result on
shared storage, so stopping and restarting at any point neither loses nor
repeats rows:

* ``stream_silver_ingest``: stateless cleaning into an append-only Parquet
  sink; the file sink's commit log makes the output exactly-once.
* ``stream_current_inventory``: each batch's current records are stored, and readers
  take each bridge's newest (greatest ``submitted_at``); no row is ever discarded as late.
* ``stream_daily_submissions``: a stateful windowed count with no watermark
  (every late row is still counted; state is one row per day and state, so it
  grows with the calendar, not with the data); readers take each day's last count.
* ``stream_risk_alerts``: scoring with stream-static broadcast joins, then the
  earliest high-risk submission per bridge.
* ``silent_bridges``: bridges that did not report again within their inspection
  interval; the stored silences are replaced after each run, since late rows correct them.

The last four store each batch as a partition of a Parquet table and aggregate
by key when it is read.  When Spark replays the last batch on restart, its
partition is replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.functions.calendar import LONGEST_INTERVAL
from trestle.functions.lenient import lenient_int
from trestle.operators.records import earliest_records, latest_records, successive_pairs
from trestle.plans import spec
from trestle.plans.layers import GOLD_SQL, gold_of, lenient_sql, read_code_tables, silver_of
from trestle.session import new_shared_folder
from trestle.sources.layers import read_batches, read_layer, write_batch, write_layer
from trestle.sources.tables import table_path


def read_stream(
    spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a table of the source folder.

    A table stored as one file is streamed from its folder with a file-name
    filter (file streams read folders); a table stored as a folder of files is
    streamed directly, and new files dropped there arrive as new batches.
    """
    static = spark.read.parquet(table_path(source_dir, name))
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = static.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)
    return reader.parquet(table_path(source_dir, name))


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _drain(rows: DataFrame, table: str, checkpoint: str, reduce: Callable[[DataFrame], DataFrame], mode: str = "append") -> DataFrame:
    """Store what ``reduce`` leaves of each batch, then return what it leaves of all of them."""
    sink = rows.writeStream.outputMode(mode).foreachBatch(lambda batch, number: write_batch(reduce(batch), table, number))
    _run(sink, checkpoint)
    return reduce(read_batches(rows.sparkSession, table, rows))


def stream_silver_ingest_at(
    spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    root = root.rstrip("/")
    cleaned = silver_of(read_stream(spark, source_dir, spec.INVENTORY, max_files_per_trigger))
    sink = cleaned.writeStream.format("parquet").option("path", f"{root}/silver").outputMode("append")
    _run(sink, f"{root}/_progress")
    return spark.read.parquet(f"{root}/silver")


def stream_silver_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Clean arriving submissions into an append-only silver table; returns it once drained."""
    return stream_silver_ingest_at(spark, source_dir, root or new_shared_folder(spark, "stream-silver"))


def stream_current_inventory_at(
    spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    root = root.rstrip("/")
    arriving = read_stream(spark, source_dir, spec.INVENTORY, max_files_per_trigger)

    def newest(rows: DataFrame) -> DataFrame:
        return latest_records(rows, spec.KEY, spec.EVENT_TIME)

    return _drain(arriving, f"{root}/current", f"{root}/_progress", newest)


def stream_current_inventory(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Streaming upsert of submissions into a current-record table keyed by bridge."""
    return stream_current_inventory_at(spark, source_dir, root or new_shared_folder(spark, "stream-current"))


def stream_daily_submissions_at(
    spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    root = root.rstrip("/")
    arriving = read_stream(spark, source_dir, spec.INVENTORY, max_files_per_trigger)
    counts = arriving.groupBy(F.window(spec.EVENT_TIME, "1 day").alias("w"), "state_code").agg(
        F.count(F.lit(1)).alias("submissions")
    )
    rows = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "state_code", "submissions"
    )

    def last_counts(stored: DataFrame) -> DataFrame:
        # Update mode emits the full running count of every window touched, which only grows.
        return stored.groupBy("window_start", "window_end", "state_code").agg(F.max("submissions").alias("submissions"))

    return _drain(rows, f"{root}/daily", f"{root}/_progress", last_counts, mode="update")


def stream_daily_submissions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Submissions per state per submission day over a stream with late rows."""
    return stream_daily_submissions_at(spark, source_dir, root or new_shared_folder(spark, "stream-daily"))


def stream_risk_alerts_at(
    spark: SparkSession,
    source_dir: str,
    root: str,
    high_risk: int = 12,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    root = root.rstrip("/")
    # As for every submission's gold, a code that repeats joins each of its rows; one alert a bridge stays.
    tables = read_code_tables(spark, source_dir)
    arriving = read_stream(spark, source_dir, spec.INVENTORY, max_files_per_trigger)
    scored = gold_of(silver_of(arriving), tables)
    alerts = scored.where(F.col("risk") >= high_risk).select(spec.KEY, spec.EVENT_TIME, "state_code", "risk")

    def earliest(rows: DataFrame) -> DataFrame:
        return earliest_records(rows, spec.KEY, spec.EVENT_TIME)

    return _drain(alerts, f"{root}/alerts", f"{root}/_progress", earliest)


def stream_risk_alerts(spark: SparkSession, source_dir: str, root: str | None = None, high_risk: int = 12) -> DataFrame:
    """One alert per bridge at its earliest high-risk submission, from a stream of submissions."""
    return stream_risk_alerts_at(spark, source_dir, root or new_shared_folder(spark, "stream-alerts"), high_risk)


def silences_of(submissions: DataFrame) -> DataFrame:
    """Submissions whose bridge missed the deadline they set for the next one.

    The deadline lies one inspection interval after the submission.  It is
    missed when it passes before the bridge's next submission or, without one,
    before the last arrival of any bridge.
    """
    months = lenient_int("inspection_months")
    deadline = F.col(spec.EVENT_TIME) + F.make_ym_interval(F.lit(0), months)
    deadline = F.when((months > 0) & (months <= LONGEST_INTERVAL), deadline)
    rows = submissions.select(spec.KEY, spec.EVENT_TIME, "state_code", deadline.alias("silent_from"))
    pairs = successive_pairs(rows, spec.KEY, spec.EVENT_TIME, ["state_code", "silent_from"])
    resumed = pairs.where(F.col("prev_silent_from") < F.col(spec.EVENT_TIME)).select(
        spec.KEY,
        F.col(f"prev_{spec.EVENT_TIME}").alias(spec.EVENT_TIME),
        F.col("prev_state_code").alias("state_code"),
        F.col("prev_silent_from").alias("silent_from"),
        F.col(spec.EVENT_TIME).alias("resumed_at"),
    )
    last_arrival = submissions.agg(F.max("received_at")).scalar()
    silent = latest_records(rows, spec.KEY, spec.EVENT_TIME).where(F.col("silent_from") < last_arrival)
    return resumed.unionByName(silent, allowMissingColumns=True)


def silent_bridges_at(
    spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    root = root.rstrip("/")
    arriving = read_stream(spark, source_dir, spec.INVENTORY, max_files_per_trigger)
    arriving = arriving.select(spec.KEY, spec.EVENT_TIME, "state_code", "inspection_months", "received_at")

    def once(rows: DataFrame) -> DataFrame:
        return latest_records(rows, [spec.KEY, spec.EVENT_TIME], "received_at")

    submissions = _drain(arriving, f"{root}/submissions", f"{root}/_progress", once)
    write_layer(silences_of(submissions), f"{root}/silences")
    return read_layer(spark, f"{root}/silences")


def silent_bridges(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Bridges that stopped reporting within their own inspection interval, from a stream with late rows."""
    return silent_bridges_at(spark, source_dir, root or new_shared_folder(spark, "stream-silences"))


# Reference SQL (DuckDB dialect): what each stream holds once drained.
STREAM_DAILY_SUBMISSIONS_SQL = (
    "SELECT date_trunc('day', submitted_at) AS window_start, "
    "date_trunc('day', submitted_at) + INTERVAL 1 DAY AS window_end, state_code, count(*) AS submissions "
    "FROM bridge_inventory GROUP BY 1, 2, 3"
)


def _alerts_sql() -> str:
    return (
        f"WITH gold AS ({GOLD_SQL}) SELECT bridge_id, submitted_at, state_code, risk FROM gold WHERE risk >= 12 "
        "QUALIFY row_number() OVER (PARTITION BY bridge_id ORDER BY submitted_at) = 1"
    )


STREAM_RISK_ALERTS_SQL = _alerts_sql()
SILENT_BRIDGES_SQL = f"""
WITH s AS (
    SELECT DISTINCT bridge_id, submitted_at, state_code, {lenient_sql('inspection_months')} AS months FROM bridge_inventory
), d AS (
    SELECT bridge_id, submitted_at, state_code,
           CASE WHEN months BETWEEN 1 AND {LONGEST_INTERVAL} THEN submitted_at + to_months(months) END AS silent_from,
           lead(submitted_at) OVER (PARTITION BY bridge_id ORDER BY submitted_at) AS resumed_at
    FROM s
)
SELECT bridge_id, submitted_at, state_code, silent_from, resumed_at FROM d
WHERE silent_from < coalesce(resumed_at, (SELECT max(received_at) FROM bridge_inventory))
"""
