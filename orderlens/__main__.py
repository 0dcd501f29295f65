"""Run one job from the command line.

    python -m orderlens <job> <folder of raw tables> [--show N] [--out PATH]

``--out`` writes the result as Parquet to a new folder (it must not exist).
"""

from __future__ import annotations

import argparse

from orderlens import jobs
from orderlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    names = sorted(n for n, f in vars(jobs).items()
                   if callable(f) and getattr(f, "__module__", "") == jobs.__name__
                   and not n.startswith("_") and n not in ("training", "holdout",
                                                           "learned_vocabulary", "review_model",
                                                           "training_types"))
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__)
    parser.add_argument("job", choices=names)
    parser.add_argument("root", help="folder holding the raw tables, Parquet or CSV")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        result.write.parquet(args.out)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
