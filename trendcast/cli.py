"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files trendcast.zip trendcast/cli.py JOB --tables DIR --out DIR

(or ``python -m trendcast.cli`` where PySpark and the package are installed).

``JOB`` is the name of any function in :mod:`trendcast.plans` (for example
``training_examples`` or ``stream_feed_records``). The session must name a
shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from trendcast.plans import daily, feed, model, streams, ticks

MODULES = (daily, ticks, feed, model, streams)


def find_job(name: str):
    """The job function of that name in trendcast.plans."""
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and write its result."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("--tables", required=True, help="folder holding one Parquet table per input")
    parser.add_argument("--out", required=True, help="where to write the result as Parquet")
    parser.add_argument("--mode", default="errorifexists", help="Spark save mode for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"trendcast-{args.job}").getOrCreate()
    find_job(args.job)(spark, args.tables).write.mode(args.mode).parquet(args.out)


if __name__ == "__main__":
    main()
