"""Run one table-level job and write its result.

    python -m patronage <job> <data_dir> <output_path> [--format parquet|csv] [--master local[8]]
    python -m patronage --list

``data_dir`` holds the input tables (``invoice_lines.parquet``, ...). The
output is written with Spark (overwriting ``output_path``). On a cluster,
submit with spark-submit and set ``spark.checkpoint.dir`` to shared storage.
"""

from __future__ import annotations

import argparse
import inspect

from patronage.plans import jobs, models, reports
from patronage.session import get_session


def available_jobs() -> dict:
    """Public functions of the job modules that take (spark, data_dir)."""
    found = {}
    for module in (jobs, models, reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m patronage", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_path", nargs="?")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in registry.items():
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in registry or not args.data_dir or not args.output_path:
        parser.error("give a job from --list, a data folder and an output path")
    spark = get_session(f"patronage-{args.job}", master=args.master)
    result = registry[args.job](spark, args.data_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output_path)
    else:
        writer.parquet(args.output_path)


if __name__ == "__main__":
    main()
