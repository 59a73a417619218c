"""Run one job on a folder of survey tables: `python -m tallyloom JOB FOLDER [--out PATH] [--show N]`."""

from __future__ import annotations

import argparse
import inspect

from tallyloom.plans import jobs
from tallyloom.session import build_session


def job_names() -> list[str]:
    """Public functions of `tallyloom.plans.jobs` taking (spark, folder)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params[:2] == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tallyloom", description=__doc__)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding the survey tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
