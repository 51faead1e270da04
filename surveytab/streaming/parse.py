"""Fixed-width records parsed as they arrive, with the same output and quarantine as the batch parse.

The layouts are a static table joined to the stream (broadcast, one row per
release).  Parsed records and short records go to two Parquet file sinks,
each with its own checkpoint; the file sink's commit log makes every
micro-batch land exactly once, so a restart neither loses nor repeats records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveytab.session import new_run_dir
from surveytab.sources.fixed_width import cut_records, layouts_by_release, read_parsed, short_records
from surveytab.sources.tables import read_table, stream_table


def start_parse(
    spark: SparkSession, records: DataFrame, layouts: DataFrame, out: str, available_now: bool = True
) -> list:
    """Start the record and quarantine sinks; returns both ``StreamingQuery`` handles."""
    queries = []
    for df, name in ((cut_records(records, layouts), "records"), (short_records(records, layouts), "quarantine")):
        writer = (
            df.writeStream.format("parquet")
            .partitionBy("release")
            .option("path", f"{out}/{name}")
            .option("checkpointLocation", f"{out}/checkpoint-{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries


def stream_parse_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse raw records as a stream; returns the parsed records once all available files are done."""
    out = out or new_run_dir(spark, "stream-parse")
    records = stream_table(spark, root, "microdata_lines")
    layouts = layouts_by_release(read_table(spark, root, "layout_fields"))
    for q in start_parse(spark, records, layouts, out):
        q.awaitTermination()
    return read_parsed(spark, out)
