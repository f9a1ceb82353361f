"""Run one named job from the command line.

    python -m newsloom JOB DATA_DIR [--store DIR] [--master URL] [--show N] [--out PATH]

``JOB`` is a job name such as ``recommendation_feed``; ``DATA_DIR`` holds the
input tables as ``<name>.parquet``.  The result is shown, or written as
Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from newsloom.plans import JOBS
from newsloom.session import STORE_CONF, build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="newsloom", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--store", help="workspace folder for models and stored tables")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", help="write the result here as Parquet")
    args = parser.parse_args(argv)
    spark = build_session(f"newsloom-{args.job}", master=args.master)
    if args.store:
        spark.conf.set(STORE_CONF, args.store)
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
