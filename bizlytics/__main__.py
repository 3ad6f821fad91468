"""Run the case studies as batch jobs.

    spark-submit --py-files bizlytics.zip bizlytics/__main__.py list --data /lake/bank
    python -m bizlytics answer bank_running_balance --data /lake/bank --out /results/run-42
    python -m bizlytics study delivery --data /lake/delivery --out /results/run-42

``answer`` computes one answer; ``study`` computes every answer of a study (loading its tables
into the study's namespace first, as the reports do). Each answer is written as Parquet to
``<out>/<answer>``; an existing folder there is an error, so a run never replaces earlier
results. The Spark session comes from the environment (``spark-submit`` settings or a local
default).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from bizlytics.plans import bank, delivery, loyalty, mart, subscriptions
from bizlytics.streaming import live_balance

STUDIES = {
    "loyalty": (loyalty.Loyalty, loyalty.load),
    "delivery": (delivery.Delivery, delivery.load),
    "subs": (subscriptions.Subscriptions, subscriptions.load),
    "bank": (bank.Bank, bank.load),
    "mart": (mart.Mart, None),
}

# Answers that write tables or run a stream, beside the study classes' answers.
JOBS = {
    "loyalty_load": loyalty.load,
    "delivery_load": delivery.load,
    "delivery_clean_runner_orders": delivery.clean_runner_orders,
    "delivery_clean_customer_orders": delivery.clean_customer_orders,
    "subs_load": subscriptions.load,
    "bank_load": bank.load,
    "bank_live_balance": live_balance.live_balance,
    "mart_clean_weekly_sales": mart.clean_weekly_sales,
    "mart_clean_weekly_sales_fixed": mart.cleaned_weekly_sales,
}


def _study_of(answer: str) -> str:
    prefix = answer.split("_", 1)[0]
    if prefix not in STUDIES:
        raise SystemExit(f"unknown answer {answer!r}; run 'list' for the names")
    return prefix


def answer_names(spark: SparkSession, data_dir: str) -> list[str]:
    names = set(JOBS)
    for cls, _ in STUDIES.values():
        names.update(cls.read(spark, data_dir).answers())
    return sorted(names)


def compute(spark: SparkSession, answer: str, data_dir: str) -> DataFrame:
    if answer in JOBS:
        return JOBS[answer](spark, data_dir)
    cls, _ = STUDIES[_study_of(answer)]
    answers = cls.read(spark, data_dir).answers()
    if answer not in answers:
        raise SystemExit(f"unknown answer {answer!r}; run 'list' for the names")
    return answers[answer]


def write(df: DataFrame, out: str, name: str) -> None:
    df.write.mode("errorifexists").parquet(f"{out.rstrip('/')}/{name}")


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="bizlytics", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    ls = sub.add_parser("list", help="print the answer names")
    ls.add_argument("--data", required=True, help="folder holding <table>.parquet")
    one = sub.add_parser("answer", help="compute one answer")
    one.add_argument("name")
    whole = sub.add_parser("study", help="compute every answer of a study")
    whole.add_argument("name", choices=sorted(STUDIES))
    for s in (one, whole):
        s.add_argument("--data", required=True, help="folder holding <table>.parquet")
        s.add_argument("--out", required=True, help="folder to write <answer>/ Parquet results into")
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"bizlytics-{args.command}").getOrCreate()
    if args.command == "list":
        print("\n".join(answer_names(spark, args.data)))
    elif args.command == "answer":
        write(compute(spark, args.name, args.data), args.out, args.name)
    else:
        cls, load = STUDIES[args.name]
        if load is not None:
            write(load(spark, args.data), args.out, f"{args.name}_load")
        for name, df in cls.read(spark, args.data).answers().items():
            write(df, args.out, name)
    return 0


if __name__ == "__main__":
    sys.exit(main())
