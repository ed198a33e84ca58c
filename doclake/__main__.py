"""Run one job from the command line (``spark-submit`` or ``python -m doclake``).

    python -m doclake top_words /data/patents --show 20 --conf spark.sql.shuffle.partitions=64
    spark-submit --py-files doclake.zip doclake/__main__.py silver_qualify /data/patents
    python -m doclake word_frequencies /data/patents --output /data/gold/word_frequencies

The job's result is shown, or written as Parquet to ``--output`` (which must not
exist yet).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from doclake import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="doclake", description="Run a doclake job over a folder of tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding patent_archives, bronze_documents and manifest_lines")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no --output is given")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                        help="Spark setting for the session (repeatable)")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"doclake-{args.job}")
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
