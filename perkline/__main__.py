"""Run jobs from the command line.

    python -m perkline --list
    python -m perkline JOB DATA_DIR [--out PATH] [--show N]
    python -m perkline cost_models_job DATA_DIR [--run-date D] [--rate R] [--threshold N] [--daily-cost C]
    python -m perkline payroll-csv ROSTER.csv ACTIVITIES.csv --out PAYROLL_TABLE
    python -m perkline generate-csv ROSTER.csv SPORTS.csv --out ACTIVITIES_FOLDER [--seed N]

``DATA_DIR`` holds the input tables as ``<name>.parquet``.  With ``--out``
a job's result is written there as Parquet; otherwise ``--show`` rows are
printed.  The cost jobs (``cost_models_job``, ``quality_report``,
``assertion_failures``, ``budget_check``) take a run date, bonus rate, activity
threshold and daily cost.  ``payroll-csv`` runs the monthly payroll over the roster
(Latin-1, ';') and activity (UTF-8, ',') exports, overwrites the payroll
table and prints the run summary; ``generate-csv`` writes seeded stand-in
activity records as a CSV folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys
from decimal import Decimal

from pyspark.sql import SparkSession

from perkline.policy import DEFAULT_POLICY
from perkline.registry import QUERIES

PRICED_JOBS = ("cost_models_job", "quality_report", "assertion_failures", "budget_check")


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="perkline", description="Employee-benefit jobs on Spark.")
    ap.add_argument("job", nargs="?")
    ap.add_argument("inputs", nargs="*")
    ap.add_argument("--out")
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("--seed", type=int, default=42)
    ap.add_argument("--run-date", type=dt.date.fromisoformat)
    ap.add_argument("--rate", type=Decimal, help="bonus as a share of salary")
    ap.add_argument("--threshold", type=int, help="activities needed for wellness days")
    ap.add_argument("--daily-cost", type=Decimal, help="cost of one wellness day")
    ap.add_argument("--list", action="store_true")
    ap.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = ap.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(QUERIES) + ["payroll-csv", "generate-csv"]))
        return 0
    changes = {"bonus_rate": args.rate, "min_activities": args.threshold, "daily_cost": args.daily_cost}
    changes = {k: v for k, v in changes.items() if v is not None}
    pricing = {"policy": DEFAULT_POLICY.with_(**changes)} if changes else {}
    if args.run_date:
        pricing["as_of"] = args.run_date
    if pricing and args.job not in PRICED_JOBS:
        ap.error(f"a run date and policy values apply to {', '.join(PRICED_JOBS)} only")
    spark = (SparkSession.builder.appName(f"perkline-{args.job}")
             .config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate())
    if args.job in ("payroll-csv", "generate-csv"):
        if len(args.inputs) != 2 or not args.out:
            ap.error(f"{args.job} needs two CSV paths and --out")
        if args.job == "payroll-csv":
            from perkline.plans.payroll import run_payroll_from_csv

            run = run_payroll_from_csv(spark, args.inputs[0], args.inputs[1], args.out, publish=lambda s: None)
            print(json.dumps({"stage_counts": run.stage_counts, "summary": run.summary}, default=str))
        else:
            from perkline.plans.generation import generate_from_csv

            generate_from_csv(spark, args.inputs[0], args.inputs[1], args.out, seed=args.seed)
        return 0
    if args.job not in QUERIES or len(args.inputs) != 1:
        ap.error("give a job name (see --list) and the folder holding the input tables")
    df = QUERIES[args.job](spark, args.inputs[0], **pricing)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
