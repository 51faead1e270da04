"""Continuous ingest of person rows into the store, and running tallies per quarter and state.

Every micro-batch appends only rows the store does not hold yet (checked by
fingerprint against stored rows with the same delivery times), so exact re-deliveries
are dropped even when they arrive in different batches, and a batch replayed
after a failure adds nothing.  The store is the state of both jobs: it grows
with the data in a partitioned table instead of in executor memory, and no
quarter is ever closed, so late rows land in their own quarter.

Running tallies are a small table keyed by quarter and state.  Each batch adds
the rows that it put into the store to the table as the batch before left it,
and writes the result beside that table (``side=0`` and ``side=1`` take turns),
so a replayed batch does not count twice and readers always find a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.session import new_run_dir
from surveytab.sources.respondents import read_respondents
from surveytab.sources.store import BATCH, append_new_rows, quarters_filter, read_store, touched_quarters
from surveytab.sources.tables import has_table, stream_table


TALLY_KEY = ["ano", "trimestre", "uf"]
_TALLIES = "ano int, trimestre int, uf string, rows long, n double, batch long, side int"


def _tallies_after(spark: SparkSession, tallies: str, before: int | None = None) -> tuple[DataFrame, int]:
    """The newest tallies, or the newest of a batch earlier than ``before``, and the side they lie on."""
    if not has_table(spark, tallies):
        return spark.createDataFrame([], _TALLIES), 1
    table = spark.read.schema(_TALLIES).parquet(tallies)
    sides = [(r["batch"], r["side"]) for r in table.select("batch", "side").distinct().collect()]
    batch, side = max((s for s in sides if before is None or s[0] < before), default=(-1, 1))
    return table.where((F.col("side") == side) & (F.col("batch") == batch)), side


def tally_batch(spark: SparkSession, store: str, quarters: list[tuple[int, int]], tallies: str, batch_id: int) -> None:
    """Add the rows and estimated population that one batch brought into the store to the tallies."""
    rows = spark.read.parquet(store).where(quarters_filter(quarters) & (F.col(BATCH) == batch_id))
    added = rows.groupBy(F.col("Ano").alias("ano"), F.col("Trimestre").alias("trimestre"), F.col("UF").alias("uf")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("V1028").alias("n")
    )
    held, side = _tallies_after(spark, tallies, before=batch_id)
    both = held.select(*added.columns).unionByName(added).groupBy(*TALLY_KEY).agg(F.sum("rows").alias("rows"), F.sum("n").alias("n"))
    # One file, so that a table is there as a whole or not at all.
    both.withColumn("batch", F.lit(batch_id).cast("long")).coalesce(1).write.mode("overwrite").parquet(f"{tallies}/side={1 - side}")


def read_tallies(spark: SparkSession, tallies: str) -> DataFrame:
    """Rows and estimated population per quarter and state over all batches so far."""
    return _tallies_after(spark, tallies)[0].select(*TALLY_KEY, "rows", "n")


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: str, tallies: str | None = None) -> None:
    """One micro-batch: append new distinct rows, then sum them."""
    quarters = touched_quarters(batch)
    if not quarters:
        return
    append_new_rows(spark, batch, store, batch_id)
    if tallies:
        tally_batch(spark, store, quarters, tallies, batch_id)


def start_ingest(
    spark: SparkSession,
    source: DataFrame,
    store: str,
    checkpoint: str,
    tallies: str | None = None,
    available_now: bool = True,
):
    """Start the ingest stream; returns the running ``StreamingQuery``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        # Not cached: unpacked, the replicate weights take about twenty times the room of their files.
        ingest_batch(spark, batch, batch_id, store, tallies)

    writer = source.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_release_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest person rows as they arrive; the finished store equals the batch-built store."""
    out = out or new_run_dir(spark, "stream-ingest")
    query = start_ingest(spark, stream_table(spark, root, "respondents"), f"{out}/rows", f"{out}/checkpoint")
    query.awaitTermination()
    return read_store(spark, f"{out}/rows", read_respondents(spark, root).columns)


def stream_state_tallies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running rows and estimated population per quarter and state as person rows stream in."""
    out = out or new_run_dir(spark, "stream-tallies")
    query = start_ingest(
        spark, stream_table(spark, root, "respondents"), f"{out}/rows", f"{out}/checkpoint", tallies=f"{out}/tallies"
    )
    query.awaitTermination()
    return read_tallies(spark, f"{out}/tallies")
