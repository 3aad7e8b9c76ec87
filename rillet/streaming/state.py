"""State that streaming jobs keep in tables: changelogs, running totals and open purchases."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.running import in_chunks, prefix_aggregate, time_cuts

# Micro-batches after which the totals of all keys are written as one snapshot.
SNAPSHOT_EVERY = 64


def add_running_totals(batch: DataFrame, batch_id: int, path: str, key: str, order: list[str], value: str,
                       out: str) -> DataFrame:
    """Add ``out`` to a micro-batch: the running sum of ``value`` per ``key`` over all batches so far.

    Within a batch, rows count in ``order``; across batches, as they are delivered. A key's
    rows are summed in chunks of time, so no task holds them all. The folder ``path`` keeps the sums
    of each batch and, every ``SNAPSHOT_EVERY`` batches, those of all before it. Only sums of earlier batches are
    read, so a batch that is replayed after a failure gets the same totals.
    """
    spark = batch.sparkSession
    schema = f"{key} {batch.schema[key].dataType.simpleString()}, total bigint, batch_id bigint"
    snapshot = batch_id // SNAPSHOT_EVERY * SNAPSHOT_EVERY

    def earlier(from_id: int, to_id: int) -> DataFrame:
        """Totals of the batches before ``to_id``, from the snapshot made at ``from_id`` on."""
        sums = spark.createDataFrame([], schema)
        if to_id > from_id:
            # A replayed batch has written its sums twice.
            sums = (spark.read.schema(schema).parquet(f"{path}/sums")
                    .where((F.col("batch_id") >= from_id) & (F.col("batch_id") < to_id)).distinct())
        if from_id:
            sums = sums.union(spark.read.schema(schema).parquet(f"{path}/snapshots")
                              .where(F.col("batch_id") == from_id).distinct())
        return sums.groupBy(key).agg(F.sum("total").alias("total"))

    if batch_id and batch_id == snapshot:
        (earlier(snapshot - SNAPSHOT_EVERY, snapshot).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(f"{path}/snapshots"))
    (batch.groupBy(key).agg(F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias("total"))
     .withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(f"{path}/sums"))
    before = earlier(snapshot, batch_id).select(F.col(key).alias("_key_before"), F.col("total").alias("_before"))
    running = prefix_aggregate(in_chunks(batch, time_cuts(batch, order[0]), order[0]), [key], order, "_chunk",
                               value, out)
    return (running.join(before, F.col(key).eqNullSafe(F.col("_key_before")), "left")
            .withColumn(out, (F.col(out) + F.coalesce("_before", F.lit(0))).cast("bigint"))
            .drop("_chunk", "_key_before", "_before"))


def dated_rows(batch: DataFrame, batch_id: int, path: str, date: str, order: list[str], lateness_seconds: int,
               window_seconds: int) -> tuple[DataFrame, DataFrame, Column]:
    """Keep the dated rows of a micro-batch, and return those of all batches that can still matter.

    A row is late if its ``date`` lies more than ``lateness_seconds`` behind the latest one of all rows before it, in
    ``order`` within its batch, so it doesn't matter where the log is cut into batches. Returns the rows, each with its
    ``batch_id``, that came in time and can still pair with a new one or go out alone; the rows of ``batch`` that are late
    or have no date; and the condition on the former that their window closes with this batch.
    """
    spark = batch.sparkSession
    latest = "latest bigint, batch_id bigint"
    newest = batch.agg(F.max(F.unix_micros(date)).alias("latest"), F.lit(batch_id).cast("bigint").alias("batch_id"))
    newest.write.mode("append").parquet(f"{path}/latest")
    seen = spark.read.schema(latest).parquet(f"{path}/latest").where(F.col("batch_id") <= batch_id)
    before, now = seen.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("latest"))), F.max("latest")).first()
    first = -(1 << 62)
    closed, closing = (first if t is None else t - lateness_seconds * 1_000_000 for t in (before, now))
    micros, window = F.unix_micros(date), window_seconds * 1_000_000
    cuts = time_cuts(batch, order[0], int(spark.conf.get("spark.sql.shuffle.partitions")))
    running = prefix_aggregate(in_chunks(batch, cuts, order[0]), [], order, "_chunk", date, "_latest", "max",
                               inclusive=False)
    latest_before = F.greatest(F.unix_micros("_latest"), F.lit(before).cast("bigint"))
    late = F.coalesce(micros < latest_before - lateness_seconds * 1_000_000, micros.isNull())
    judged = running.withColumn("_late", late).select(*batch.columns, "_late")
    day = F.floor(micros / F.lit(86_400_000_000))
    kept = judged.where("not _late").drop("_late").withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn("day", day)
    kept.write.mode("append").partitionBy("day").parquet(f"{path}/rows")
    # Whole days are pruned by the folder names. A replayed batch has written its rows twice.
    rows = (spark.read.schema(kept.schema).parquet(f"{path}/rows")
            .where((F.col("day") >= (closed - 2 * window) // 86_400_000_000) & (F.col("batch_id") <= batch_id)
                   & (micros >= closed - 2 * window)).drop("day").distinct())
    return rows, judged.where("_late").drop("_late"), (micros + window >= closed) & (micros + window < closing)


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows with its batch id.

    A batch that is replayed after a failure appends the same rows again under the same id.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)
    return write


def changelog_writer(path: str, key: str, every: int = SNAPSHOT_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's updated rows with its batch id.

    ``every`` batches start a new ``epoch``, a folder that begins with the last update of each key so far. So
    :func:`read_changelog_table` reads one epoch, however long the history. A batch that is replayed after a failure
    appends the same rows again under the same batch id; readers collapse them, so the
    table is exactly once without ever deleting output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows, epoch = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id // every
        if epoch and batch_id % every == 0:
            schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, epoch int"
            held = batch.sparkSession.read.schema(schema).parquet(path).where(F.col("epoch") < epoch)
            rows = rows.unionByName(_last_updates(_last_epoch(held), key).drop("epoch"))
        rows.withColumn("epoch", F.lit(epoch)).write.mode("append").partitionBy("epoch").parquet(path)
    return write


def _last_epoch(updates: DataFrame) -> DataFrame:
    """Updates of the newest epoch; a table without epochs is one."""
    if "epoch" not in updates.columns:
        return updates
    return updates.where(F.col("epoch") == F.lit(updates.agg(F.max("epoch")).first()[0]))


def _last_updates(updates: DataFrame, key: str) -> DataFrame:
    last = updates.groupBy(key).agg(F.max_by(F.struct(*updates.columns), "batch_id").alias("_last"))
    return last.select("_last.*")


def read_changelog(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Every update of a changelog table, one row per (batch, key)."""
    return spark.read.parquet(path).dropDuplicates(["batch_id", key])


def compact_changelog(spark: SparkSession, path: str, key: str, out_path: str) -> None:
    """Write the last update of each key to the new folder ``out_path``, which reads as the same table."""
    _last_updates(_last_epoch(spark.read.parquet(path)), key).drop("epoch").write.parquet(out_path)


def read_changelog_table(spark: SparkSession, path: str, key: str, value_cols: list[str],
                         deleted: str | None = None) -> DataFrame:
    """The table a changelog describes: per key, the values of its last batch.

    With ``deleted``, keys whose last update is a delete have no row.
    """
    updates = _last_epoch(spark.read.parquet(path))
    carried = [*value_cols, *([deleted] if deleted else [])]
    last = (updates.groupBy(key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in carried]), F.col("batch_id")).alias("_last"))
            .select(key, *[F.col("_last").getField(c).alias(c) for c in carried]))
    if deleted:
        last = last.filter(~F.col(deleted)).drop(deleted)
    return last
