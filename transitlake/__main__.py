"""Run one job from the command line.

    python -m transitlake <job> <tables_folder> [--out PATH] [--show N] [--param key=value ...]

The job reads `<table>.parquet` datasets from the folder; its result is
written as Parquet to --out, or its first N rows are printed. Parameters are
passed to the job by keyword (for example --param date=2024-04-10 --param
shift=Noite). Jobs that write intermediate tables need spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from transitlake import jobs


def _job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m transitlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--param", action="append", default=[], help="key=value passed to the job")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = (SparkSession.builder.appName(f"transitlake {args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    df = getattr(jobs, args.job)(spark, args.tables, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
