"""Run one shop job from the command line.

    python -m shoplake monthly_revenue /data/shop --show 20
    python -m shoplake top_customers /data/shop --param k=5 --write /data/reports/top5
    spark-submit --py-files shoplake.zip shoplake/__main__.py validate_shop_tables \
        /data/shop --out /data/reports/violations

``--param name=value`` passes extra job parameters (integers and decimals are
converted, ``YYYY-MM-DD`` or ``YYYY-MM-DDTHH:MM:SS`` become times).
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime

from shoplake import jobs
from shoplake.session import shop_session


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def _value(text: str):
    for convert in (int, float):
        try:
            return convert(text)
        except ValueError:
            pass
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplake", description="Run one shop job.")
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("root", help="folder holding shop_<table>.parquet for each table")
    parser.add_argument("--out", help="folder for the tables and parts the job writes")
    parser.add_argument("--param", action="append", default=[], help="extra parameter name=value")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--write", help="also write the result as Parquet to this folder")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    params = dict(p.split("=", 1) for p in args.param)
    params = {k: _value(v) for k, v in params.items()}
    fn = getattr(jobs, args.job)
    if args.out and "out" in inspect.signature(fn).parameters:
        params["out"] = args.out
    spark = shop_session(f"shoplake-{args.job}", master=args.master)
    result = fn(spark, args.root, **params)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
