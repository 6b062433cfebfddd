"""Command line: run the pipeline over a folder of source tables.

    python -m cadastra.cli pipeline --tables DIR --out DIR [--master local[8]]

Steps: silver (ZSTD Parquet, multi-dwelling side table, loss journal, neutralised-room
count), gold (partitioned by year, JSON run summary), quality gate (report, violations,
failure exit code), market exports (monthly trend partitioned by type and segment,
district report CSV, sample CSV), price model (saved pipeline and summary) and its release gate. A failed gate
gives exit status 1; what was written before it stays.
"""

from __future__ import annotations

import argparse
import json
import sys

from .plans import explore, gold_build, market, model, quality, silver
from .plans.inputs import silver_steps
from .plans.model import ModelGateFailed
from .plans.quality import QualityGateFailed
from .session import build_session
from .settings import DEFAULT


def run_pipeline(spark, tables: str, out: str, train: bool = True) -> dict:
    out = out.rstrip("/")
    DEFAULT.validate()
    report = {"silver": silver.write_silver(silver_steps(spark, tables), out)}
    report["gold"] = gold_build.write_gold(spark, tables, out)
    quality.run_quality_gate(spark, tables, f"{out}/quality")
    market.write_monthly_trend(market.monthly_trend(spark, tables), f"{out}/monthly_trend")
    explore.export_district_market(spark, tables, f"{out}/district_market")
    explore.write_sales_sample(spark, tables, f"{out}/sales_sample")
    if train:
        report["model"] = model.run_training(spark, tables, f"{out}/model")
        model.enforce_gate(model.regression_gate(spark, tables))
    return report


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="cadastra")
    sub = ap.add_subparsers(dest="cmd", required=True)
    p = sub.add_parser("pipeline", help="silver, gold, quality gate, exports and model")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--master", default=None)
    p.add_argument("--no-model", action="store_true")
    args = ap.parse_args(argv)
    spark = build_session(master=args.master)
    try:
        print(json.dumps(run_pipeline(spark, args.tables, args.out, train=not args.no_model), default=str))
    except (QualityGateFailed, ModelGateFailed) as e:
        print(str(e), file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
