"""Command line: ``python -m tripframe -i INPUT -o OUTPUT -t TARGET [-p PARAM]``.

TARGET is one of make_trips, filter_raw_bbox_make_trips, filter_distance,
filter_bbox and filter_jouney (case and outer spaces ignored); PARAM is the
region WKT, the length in metres or the journey id the target needs.  The
Spark session comes from the environment (spark-submit settings).
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from tripframe.plans.jobs import TARGETS, run_target


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="tripframe", description="Build and extract vehicle trips.")
    parser.add_argument("-i", "--input", required=True, help="input path or glob")
    parser.add_argument("-o", "--output", required=True, help="output folder (replaced)")
    parser.add_argument("-t", "--target", required=True, help=f"one of {', '.join(TARGETS)}")
    parser.add_argument("-p", "--param", default=None, help="region WKT, length in metres or journey id")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tripframe {args.target.strip()}").getOrCreate()
    result = run_target(spark, args.target, args.input, args.output, args.param)
    print(json.dumps(result))
    return result


if __name__ == "__main__":
    main()
