"""Command line: run the whole job, or one stage, over a folder of CSV exports.

    python -m shopflow --csv-root /data/exports --work-root /data/shopflow [--phase ingest|features|segment|all]

Each stage reads the previous stage's written tables below ``--work-root``.
``--checkpoint-dir`` must name shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shopflow.plans.run_all import STAGES, run_all_stages
from shopflow.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopflow", description=__doc__.splitlines()[0])
    parser.add_argument("--csv-root", required=True, help="folder holding the monthly CSV exports")
    parser.add_argument("--work-root", required=True, help="folder for every stage's outputs")
    parser.add_argument("--phase", default="all", choices=("all",) + STAGES, help="stage to run (default: all)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints")
    parser.add_argument("--features-method", default="by_source", choices=("by_source", "exact"))
    args = parser.parse_args(argv)
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    already_running = SparkSession.getActiveSession() is not None
    spark = build_session(master=args.master, **conf)
    stages = STAGES if args.phase == "all" else (args.phase,)
    try:
        run_all_stages(spark, args.csv_root, args.work_root, stages=stages, features_method=args.features_method).show(
            truncate=False
        )
    except Exception as err:
        print(f"shopflow: {err}", file=sys.stderr)
        return 1
    finally:
        if not already_running:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
