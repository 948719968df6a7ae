"""Run one job over a folder of tables.

    python -m tierload <job> <tables_dir> [--output PATH] [--show N]

Without --output the result is shown (N rows); with it, the result is written
as Parquet to PATH. `python -m tierload --list` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from tierload.plans import jobs
from tierload.session import build_session


def available() -> dict:
    return {
        name: fn for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tierload")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    names = available()
    if args.list or not args.job:
        print("\n".join(sorted(names)))
        return
    spark = build_session()
    result = names[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
