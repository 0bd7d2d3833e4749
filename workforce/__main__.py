"""Run one job from the command line.

    python -m workforce <job> <input-folder> [--as-of yyyy-MM-dd] [--strict] [--out folder] [--show n]

``<job>`` is any function of :mod:`workforce.jobs`, for example
``dump_to_report`` or ``dept_gender_metrics``. Jobs that write tables or the
report write under ``--out``; for the others, ``--out`` saves the result as
Parquet in ``<out>/<job>`` and, without it, the first ``--show`` rows are
printed. ``--strict`` makes loads, histories and snapshots fail on bad input. Submit it with ``spark-submit`` to run on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from workforce import jobs
from workforce.session import build_session


def main(argv: list[str] | None = None) -> int:
    names = sorted(n for n, f in vars(jobs).items()
                   if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))
    parser = argparse.ArgumentParser(prog="python -m workforce", description="Run one workforce job.")
    parser.add_argument("job", choices=names)
    parser.add_argument("input", help="folder holding <table>.parquet for each table")
    parser.add_argument("--as-of", dest="as_of", help="date the job resolves, yyyy-MM-dd")
    parser.add_argument("--strict", action="store_true", help="fail on bad input instead of leaving it out")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    job = getattr(jobs, args.job)
    params = inspect.signature(job).parameters
    kwargs = {}
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.strict:
        if "strict" not in params:
            parser.error(f"{args.job} has no strict run")
        kwargs["strict"] = True
    writes_itself = "out_dir" in params
    if writes_itself and args.out:
        kwargs["out_dir"] = args.out
    spark = build_session(app_name=f"workforce-{args.job}")
    result = job(spark, args.input, **kwargs)
    if args.out and not writes_itself:
        result.write.mode("overwrite").parquet(f"{args.out.rstrip('/')}/{args.job}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    code = main()
    build_session().stop()
    sys.exit(code)
