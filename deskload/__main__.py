"""Run one job over a folder of tables and write its result.

    python -m deskload JOB TABLES_DIR OUTPUT [--format parquet] [--mode errorifexists]
        [--as-of 2018-03-25] [--results-dir DIR] [--state-dir DIR] ...

JOB is any function of :mod:`deskload.plans.jobs` or :mod:`deskload.streaming.jobs`
that takes ``(spark, tables_dir)``, for example ``score_by_status`` or
``stream_ticket_upsert``.  Options that a job takes as parameters are passed on:
``--as-of``, ``--period-days``, ``--interval-days``, ``--robust`` and ``--alpha`` make
up the scoring settings.  ``--source`` lets any job read its tickets from another path,
format or catalog table.  The Spark session comes from the environment
(``spark-submit`` settings or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from dataclasses import replace

from pyspark.sql import SparkSession

from deskload.plans import jobs
from deskload.streaming import jobs as stream_jobs

OWN_OPTIONS = ("job", "tables_dir", "output", "format", "mode", "source", "source_format")
SETTINGS_OPTIONS = ("as_of", "period_days", "interval_days", "robust", "alpha")


def available_jobs() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    choices = available_jobs()
    parser = argparse.ArgumentParser(prog="deskload", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(choices))
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="errorifexists")
    given = {"default": argparse.SUPPRESS}
    scoring = parser.add_argument_group("scoring settings")
    scoring.add_argument("--as-of", type=dt.date.fromisoformat, help="anchor day", **given)
    scoring.add_argument("--period-days", type=int, help="look-back", **given)
    scoring.add_argument("--interval-days", type=int, **given)
    scoring.add_argument("--robust", action="store_true", help="band around the median", **given)
    scoring.add_argument("--alpha", type=float, help="level of a Student-t band", **given)
    scoring.add_argument("--ordered", action="store_true", help="scores in key order", **given)
    source = parser.add_argument_group("another ticket table")
    source.add_argument("--source", help="path or catalog table")
    source.add_argument("--source-format", default="parquet", help="any Spark format, or table")
    places = parser.add_argument_group("where jobs write, and as whom")
    for name in ("--results-dir", "--quarantine-dir", "--state-dir", "--developer"):
        places.add_argument(name, **given)
    for name in ("--detail-target", "--total-target", "--target-format"):
        places.add_argument(name, help="of published scores; format table: catalog tables", **given)
    places.add_argument("--files-per-batch", type=int, help="of a stream", **given)
    weekly = parser.add_argument_group("scheduled weekly run")
    for name in ("--first-anchor", "--last-anchor"):
        weekly.add_argument(name, type=dt.date.fromisoformat, **given)
    saved = parser.add_argument_group("saved extracts")
    saved.add_argument("--snapshot-dir", **given)
    saved.add_argument("--fields", type=lambda x: x.split(","), help="separated by commas", **given)
    saved.add_argument("--refresh", action="store_true", help="extract anew", **given)
    saved.add_argument("--by-channel", action="store_true", **given)
    args = parser.parse_args(argv)
    options = {k: v for k, v in vars(args).items() if k not in OWN_OPTIONS}
    chosen = {k: options.pop(k) for k in SETTINGS_OPTIONS if k in options}
    if chosen:
        options["settings"] = replace(jobs.DEFAULTS, **chosen)
    unknown = options.keys() - inspect.signature(choices[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"deskload-{args.job}").getOrCreate()
    tables_dir = args.tables_dir
    if args.source:
        tables_dir = jobs.TablesDir(tables_dir, args.source, args.source_format)
    result = choices[args.job](spark, tables_dir, **options)
    result.write.format(args.format).mode(args.mode).save(args.output)


if __name__ == "__main__":
    main()
