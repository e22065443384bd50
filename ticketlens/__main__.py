"""Run one analysis from the command line and write or show its result.

    python -m ticketlens top_violation_codes --data /path/to/tables --year 2016 --show 20

    zip -r ticketlens.zip ticketlens
    spark-submit --master yarn --py-files ticketlens.zip ticketlens/__main__.py \\
        ticket_eda_report --data hdfs:///tables --out hdfs:///reports/2017

Without ``--out`` the first ``--show`` rows are printed; with it the whole result is written
as Parquet. The session comes from ``spark-submit`` (or a local one is started).
"""

from __future__ import annotations

import argparse
import inspect
import os

from ticketlens.plans import (
    approximate,
    forecasts,
    loading,
    models,
    overview,
    places,
    quality,
    rankings,
    report,
    revenue,
    sql_views,
    timebins,
    trends,
    vehicles,
)
from ticketlens.session import RECOMMENDED_CONF, build_session

MODULES = (overview, rankings, timebins, revenue, trends, places, quality, approximate, forecasts, loading, models,
           report, sql_views, vehicles)

#: Table-style analyses whose function name differs from the question's name.
RENAMED = {
    "clock_hour": timebins.clock_hour_table,
    "clock_hour_compat": timebins.clock_hour_compat_table,
    "time_of_day_bin": timebins.time_of_day_bin_table,
    "season_bin": timebins.season_bin_table,
}


def analyses() -> dict:
    """Every public analysis: functions whose first two parameters are ``spark, data_dir``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    found.update(RENAMED)
    return found


def main(argv: list[str] | None = None) -> None:
    table = analyses()
    parser = argparse.ArgumentParser(prog="ticketlens", description=__doc__.splitlines()[0])
    parser.add_argument("analysis", choices=sorted(table))
    parser.add_argument("--data", required=True, help="folder holding tickets.parquet and the lookups")
    parser.add_argument("--year", type=int, help="calendar year, for analyses of one year")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="master URL when not started by spark-submit")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    if spark is None:
        # Under spark-submit the JVM starts first and hands Python its gateway port; the
        # master then comes from spark-submit and must not be replaced by a local one.
        submitted = "PYSPARK_GATEWAY_PORT" in os.environ
        spark = build_session(args.master or (None if submitted else "local[*]"))
    else:
        for key, value in RECOMMENDED_CONF.items():
            # Only session settings can change on a running session.
            if key.startswith("spark.sql.") and spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    fn = table[args.analysis]
    kwargs = {}
    if args.year is not None and "year" in inspect.signature(fn).parameters:
        kwargs["year"] = args.year
    result = fn(spark, args.data, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
