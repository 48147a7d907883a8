"""Command line: list the named queries, or run one over a folder of landed tables.

    python -m leadlake list
    python -m leadlake run NAME ROOT [--out PATH] [--master URL] [--show N]

``run`` writes the result as Parquet to ``--out`` (replacing it), or shows the
first rows when no output is given.
"""

from __future__ import annotations

import argparse
import sys


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="leadlake")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("name")
    run.add_argument("root", help="folder holding the landed tables as <name>.parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--master", default=None)
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    from leadlake.plans.catalog import catalog

    queries = catalog()
    if args.cmd == "list":
        for name, fn in sorted(queries.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.name not in queries:
        print(f"unknown query: {args.name}", file=sys.stderr)
        return 2
    from leadlake.session import build_session

    spark = build_session(args.master)
    df = queries[args.name](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
