"""Command-line entry points for the batch and model jobs.

    python -m thermocast.cli train --input DIR [--target temperature_2m] [--test-frac 0.2] ...
    python -m thermocast.cli grid-search --input DIR --output DIR [--target ...] [--seed 42] [--folds 5]
    python -m thermocast.cli backtest --input DIR [--target ...] [--blocks 5]
    python -m thermocast.cli forecast-next --input DIR --model DIR --features DIR [--target ...]
    python -m thermocast.cli clean --input DIR --output DIR
    python -m thermocast.cli archive --input DIR --output DIR
    python -m thermocast.cli extremes --input DIR

The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit`` settings
(master, memory, ``spark.checkpoint.dir``) apply unchanged.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from thermocast.operators.boosting import HOURLY


def _settings(args, base):
    return base.with_(trees=args.trees, depth=args.depth, rate=args.rate, rows=args.rows, features=args.share, seed=args.seed)


def _tree_args(p, base):
    p.add_argument("--trees", type=int, default=base.trees)
    p.add_argument("--depth", type=int, default=base.depth)
    p.add_argument("--rate", type=float, default=base.rate)
    p.add_argument("--rows", type=float, default=base.rows, help="share of the rows that each tree sees")
    p.add_argument("--share", type=float, default=base.features, help="share of the features that each split sees")


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="thermocast")
    sub = ap.add_subparsers(dest="cmd", required=True)

    t = sub.add_parser("train", help="train and evaluate the hourly model; print the run record")
    t.add_argument("--input", required=True)
    t.add_argument("--target", default="temperature_2m")
    t.add_argument("--test-frac", type=float, default=0.2)
    t.add_argument("--val-frac", type=float, default=0.2)
    t.add_argument("--seed", type=int, default=42)
    _tree_args(t, HOURLY)

    g = sub.add_parser("grid-search", help="score the tuning grid on day-grouped folds")
    g.add_argument("--input", required=True)
    g.add_argument("--output", required=True)
    g.add_argument("--target", default="temperature_2m")
    g.add_argument("--seed", type=int, default=42)
    g.add_argument("--folds", type=int, default=5)

    b = sub.add_parser("backtest", help="expanding-window backtest over day blocks")
    b.add_argument("--input", required=True)
    b.add_argument("--target", default="temperature_2m")
    b.add_argument("--blocks", type=int, default=5)

    f = sub.add_parser("forecast-next", help="forecast the next reading of every station")
    f.add_argument("--input", required=True)
    f.add_argument("--model", required=True)
    f.add_argument("--features", required=True)
    f.add_argument("--target", default="temperature_2m")

    c = sub.add_parser("clean", help="clean landed hourly lines into the reading table")
    c.add_argument("--input", required=True)
    c.add_argument("--output", required=True)

    a = sub.add_parser("archive", help="ingest archive responses")
    a.add_argument("--input", required=True)
    a.add_argument("--output", required=True)

    e = sub.add_parser("extremes", help="fit next-day Tmax/Tmin models and report their errors")
    e.add_argument("--input", required=True)

    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"thermocast-{args.cmd}").getOrCreate()

    if args.cmd == "train":
        from thermocast.plans.hourly_models import train_evaluate
        rec = train_evaluate(spark, args.input, args.target, args.test_frac, args.val_frac, args.seed,
                             _settings(args, HOURLY))
        print(rec.toJSON().first())
    elif args.cmd == "grid-search":
        from thermocast.plans.hourly_models import grid_search
        res = grid_search(spark, args.input, args.target, args.seed, args.folds)
        res.orderBy("rank").coalesce(1).write.mode("overwrite").json(args.output)
        best = res.orderBy("rank").first()
        print(f"best combination {best.combo_id}: cv MAE {best.cv_mae_mean:.3f} "
              f"(trees {best.trees}, depth {best.depth}, rate {best.rate})")
    elif args.cmd == "backtest":
        from thermocast.plans.hourly_models import rolling_backtest
        rolling_backtest(spark, args.input, args.target, args.blocks, verbose=True)
    elif args.cmd == "forecast-next":
        from thermocast.plans.hourly_models import forecast_next
        from thermocast.sources.models import load_model
        forecast_next(spark, args.input, args.target, model=load_model(spark, args.model, args.features)).show(truncate=False)
    elif args.cmd == "clean":
        from thermocast.plans.hourly import run_hourly_clean
        out = run_hourly_clean(spark, args.input, args.output)
        out["missing_before_drop"].show()
    elif args.cmd == "archive":
        from thermocast.plans.archive import run_archive_ingest
        out = run_archive_ingest(spark, args.input, args.output)
        out["quarantine"].show(truncate=False)
        out["missing"].show()
    elif args.cmd == "extremes":
        from thermocast.plans.daily_models import extremes_report
        extremes_report(spark, args.input).orderBy("target", "forecaster").show()


if __name__ == "__main__":
    main()
