"""Run one catalogue job from the command line.

    python -m reelscope issues.top_countries /data/catalogue
    python -m reelscope genres.genre_trend_report /data/catalogue --output /data/out/trends

The job is ``<module>.<function>`` under ``reelscope.plans``; it is called
with the session and the data folder.  Without ``--output`` the first rows
are printed; with it the full result is written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from reelscope.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reelscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> under reelscope.plans, e.g. issues.top_countries")
    parser.add_argument("data_dir", help="folder holding the <table>.parquet datasets")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing")
    parser.add_argument("--rows", type=int, default=50, help="rows to print (default 50)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"reelscope.plans.{module_name}"), function_name)
    spark = build_session(args.master)
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
