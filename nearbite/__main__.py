"""Command line: run one job over a folder of tables and store its result.

    python -m nearbite list
    python -m nearbite run JOB TABLES_DIR OUTPUT_DIR [--master URL]
    python -m nearbite serve-saved MODEL_DIR OUTPUT_DIR [--k 5] [--master URL]

``run`` writes the job's result as Parquet to ``OUTPUT_DIR/JOB`` (the folder
must not exist). The session takes the package's recommended settings;
``spark.checkpoint.dir`` should name shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from nearbite.jobs import JOBS
from nearbite.session import RECOMMENDED_CONF


def _session(master: str | None) -> SparkSession:
    builder = SparkSession.builder.appName("nearbite")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="nearbite", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("output_dir")
    run.add_argument("--master")
    saved = sub.add_parser("serve-saved", help="top-k for every user from a saved model")
    saved.add_argument("model_dir")
    saved.add_argument("output_dir")
    saved.add_argument("--k", type=int, default=5)
    saved.add_argument("--master")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = _session(args.master)
    if args.command == "run":
        result = JOBS[args.job](spark, args.tables_dir)
        result.write.mode("errorifexists").parquet(f"{args.output_dir.rstrip('/')}/{args.job}")
    else:
        from nearbite.plans.model import recommend_from_saved

        recommend_from_saved(spark, args.model_dir, k=args.k, output_dir=args.output_dir)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
