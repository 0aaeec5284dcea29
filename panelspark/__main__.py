"""Run one job over a folder of source tables: ``python -m panelspark JOB SOURCE_DIR [OUTPUT]``.

With OUTPUT the result is written there as Parquet; otherwise the first rows
are printed.  ``python -m panelspark --list`` names the jobs.
"""

from __future__ import annotations

import argparse

from panelspark.plans import (
    backtest_jobs,
    calendar_jobs,
    credit_jobs,
    factor_jobs,
    ingest_jobs,
    model_jobs,
    neutralize_jobs,
    outlier_jobs,
    quality_jobs,
    scoring,
    segmentation_jobs,
    sentiment_jobs,
    split_jobs,
)
from panelspark.session import get_session
from panelspark.streaming import jobs as streaming_jobs
from panelspark.streaming import overdue, user_activity

MODULES = [
    ingest_jobs,
    quality_jobs,
    scoring,
    split_jobs,
    outlier_jobs,
    calendar_jobs,
    credit_jobs,
    backtest_jobs,
    factor_jobs,
    neutralize_jobs,
    model_jobs,
    segmentation_jobs,
    sentiment_jobs,
    streaming_jobs,
    overdue,
    user_activity,
]


def jobs() -> dict:
    out = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                required = code.co_argcount - len(fn.__defaults__ or ()) if code is not None else -1
                if required == 2 and code.co_varnames[:2] == ("spark", "source_dir"):
                    out[name] = fn
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="panelspark", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    spark = get_session(args.master)
    df = registry[args.job](spark, args.source_dir)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
