"""Command line: run one job over a folder of tables and save its result.

    python -m listinglens JOB DATA_DIR OUTPUT [--format parquet|json|csv]

``JOB`` is a job name such as ``search_top_k`` or ``stream_listing_index``
(``python -m listinglens --list`` prints them).  The Spark session comes
from ``spark-submit`` or the environment; set ``spark.checkpoint.dir`` to
a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from .plans import crawl_jobs, feed_jobs, gallery_jobs, result_jobs, search_jobs, stream_jobs

_MODULES = [crawl_jobs, feed_jobs, gallery_jobs, result_jobs, search_jobs, stream_jobs]


def jobs() -> dict:
    """Public ``(spark, data_dir)`` job functions of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"] and len(params) == 2:
                    found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="listinglens")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.data_dir or not args.output:
        parser.error("give a known JOB, DATA_DIR and OUTPUT (see --list)")
    spark = SparkSession.builder.appName(f"listinglens-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.output)


if __name__ == "__main__":
    main()
