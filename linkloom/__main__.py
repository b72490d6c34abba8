"""Run a ready-made query over a tables folder: ``python -m linkloom QUERY TABLES_DIR [--out PATH]``.

Without ``--out`` the first rows are shown; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from linkloom.plans import catalog
from linkloom.session import build_session


def available() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if fn.__module__ == catalog.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="linkloom", description="Run a link-analytics query over a tables folder.")
    parser.add_argument("query", choices=available())
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = getattr(catalog, args.query)(spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
