"""Run one query over a folder of tables: ``python -m aerocast QUERY DATA_DIR [--out PATH]``.

Without ``--out`` the first rows are shown; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from aerocast import jobs
from aerocast.session import create_session


def available() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]}


def main(argv: list[str] | None = None) -> None:
    queries = available()
    parser = argparse.ArgumentParser(prog="aerocast", description=__doc__)
    parser.add_argument("query", choices=sorted(queries))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = create_session(master=args.master)
    result = queries[args.query](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
