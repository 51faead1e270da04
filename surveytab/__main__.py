"""Run one analysis or job by name and write its result table.

    python -m surveytab occupation_mix /data/survey /results/occupation_mix --year 2022 --quarter 4
    python -m surveytab --list

Under ``spark-submit``, pass this file as the application with the package on
``--py-files``; the session then comes from the submit settings.

With ``--store PATH`` (the ``rows`` folder written by ``build_person_store``),
an analysis that accepts delivered rows runs on the store's de-duplicated
rows instead of the raw table, reading only the quarter and columns it uses.

A one-quarter analysis is written with ``sources.sinks.write_result`` (Parquet
and CSV, partitioned by year and quarter, replacing that quarter only).  A
table over all quarters is written as Parquet, replacing ``OUT``.  Jobs that
write their own output (the person store, record parsing, publishing, the
streaming jobs) get ``OUT`` as their output folder instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

from surveytab.plans import audits, design_checks, digital, discouraged, employment, interviews, job_search, labour, panel, places, population, smoothing
from surveytab.plans.adjusted import formal_contract_adjusted_gap
from surveytab.plans.neighbours import unemployment_against_neighbours
from surveytab.plans.publish import publish_report_tables
from surveytab.plans.releases import report_from_raw_releases
from surveytab.plans.revisions import revision_history
from surveytab.plans.weighting import calibrate_to_margins, make_replicate_weights
from surveytab.sources.fixed_width import parse_microdata_release
from surveytab.sources.history import merge_late_deliveries
from surveytab.sources.report import parse_report_series
from surveytab.sources.respondents import load_period
from surveytab.sources.shapes import load_state_shapes
from surveytab.sources.sinks import write_result
from surveytab.sources.store import FINGERPRINT, build_person_store
from surveytab.streaming.ingest import stream_release_ingest, stream_state_tallies
from surveytab.streaming.parse import stream_parse_records

ANALYSIS_MODULES = (audits, design_checks, digital, discouraged, employment, interviews, job_search, labour, panel, places, population, smoothing)
JOBS = (
    publish_report_tables, parse_microdata_release, parse_report_series, load_period, load_state_shapes,
    build_person_store, merge_late_deliveries, stream_release_ingest, stream_state_tallies, stream_parse_records,
    formal_contract_adjusted_gap, report_from_raw_releases, revision_history,
    calibrate_to_margins, make_replicate_weights, unemployment_against_neighbours,
)


def _runs_on_tables(fn: Callable) -> bool:
    params = list(inspect.signature(fn).parameters.values())
    return [p.name for p in params[:2]] == ["spark", "root"] and all(
        p.default is not inspect.Parameter.empty for p in params[2:]
    )


def catalogue() -> dict[str, Callable]:
    """Every analysis and job that runs on the input folder alone, by function name."""
    found = {
        name: fn
        for module in ANALYSIS_MODULES
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__ and not name.startswith("_") and _runs_on_tables(fn)
    }
    found.update({fn.__name__: fn for fn in JOBS})
    return dict(sorted(found.items()))


def run(
    spark: SparkSession,
    name: str,
    root: str,
    out: str,
    year: int | None = None,
    quarter: int | None = None,
    store: str | None = None,
) -> str:
    """Run ``name`` on the tables under ``root`` and write its result under ``out``; returns the written path."""
    fn = catalogue()[name]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if store is not None:
        if "respondents" not in params:
            raise ValueError(f"{name} does not run on the person store")
        kwargs["respondents"] = spark.read.parquet(store).drop(*FINGERPRINT)
        kwargs["distinct"] = True
    for key, value in (("year", year), ("quarter", quarter)):
        if value is not None:
            if key not in params:
                raise ValueError(f"{name} takes no --{key}")
            kwargs[key] = value
    one_quarter = "year" in params and "quarter" in params
    if one_quarter:
        kwargs.setdefault("year", params["year"].default)
        kwargs.setdefault("quarter", params["quarter"].default)
    if "out" in params:
        fn(spark, root, out=out, **kwargs)
        return out
    df = fn(spark, root, **kwargs)
    if one_quarter:
        write_result(df, out, kwargs["year"], kwargs["quarter"])
        return f"{out}/parquet"
    df.write.mode("overwrite").parquet(out)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m surveytab", description=__doc__.split("\n\n")[0])
    parser.add_argument("name", nargs="?", help="analysis or job to run (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("out", nargs="?", help="folder to write the result to")
    parser.add_argument("--year", type=int)
    parser.add_argument("--quarter", type=int, choices=[1, 2, 3, 4])
    parser.add_argument("--store", help="person store rows folder to read instead of the raw respondents table")
    parser.add_argument("--list", action="store_true", help="print the names that can be run")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in catalogue().items():
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32} {summary}")
        return 0
    if not (args.name and args.root and args.out):
        parser.error("name, root and out are required")
    if args.name not in catalogue():
        parser.error(f"unknown analysis {args.name!r}; see --list")
    spark = SparkSession.builder.appName(f"surveytab-{args.name}").getOrCreate()
    print(run(spark, args.name, args.root, args.out, args.year, args.quarter, args.store))
    return 0


if __name__ == "__main__":
    sys.exit(main())
