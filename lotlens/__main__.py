"""Run a job from the command line.

    python -m lotlens <job> <data_dir> [--output DIR] [--show N]
    spark-submit --py-files lotlens.zip lotlens/__main__.py <job> <data_dir>

``data_dir`` holds the listing tables (``car_listings.parquet``,
``listing_lines.parquet``, ``listing_feed.parquet``). ``--output`` sets
``spark.lotlens.outputDir``; without it jobs write below the session's
``spark.checkpoint.dir``. The job's result is written to Spark's ``noop``
sink (so it is fully computed) or shown with ``--show``.
"""

from __future__ import annotations

import argparse
import sys
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotlens.paths import OUTPUT_DIR_CONF


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every runnable job by name."""
    from lotlens.plans import band_comparison, band_jobs, history, line_jobs, listing_jobs, model_jobs, salvage
    from lotlens.streaming import jobs as stream_jobs

    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (model_jobs, band_jobs, band_comparison, history, listing_jobs, line_jobs, salvage, stream_jobs):
        for name in dir(module):
            if name.endswith("_job") and not name.startswith("_") and callable(getattr(module, name)):
                found[name.removesuffix("_job")] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="lotlens", description="Run a listing analytics job.")
    parser.add_argument("job", choices=sorted(available), metavar="job", help="one of: " + ", ".join(sorted(available)))
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="folder for the job's files (spark.lotlens.outputDir)")
    parser.add_argument("--show", type=int, default=0, help="show this many result rows instead of only computing them")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"lotlens {args.job}").getOrCreate()
    if args.output:
        spark.conf.set(OUTPUT_DIR_CONF, args.output)
    start = time.perf_counter()
    result = available[args.job](spark, args.data_dir)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.format("noop").mode("overwrite").save()
    print(f"{args.job}: done in {time.perf_counter() - start:.1f} s", file=sys.stderr)
    return 0


if __name__ == "__main__":
    sys.exit(main())
