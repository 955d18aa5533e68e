"""Run one job from the command line.

    python -m lendlake JOB PATH [--param NAME=VALUE ...] [--out FOLDER] [--show N]

JOB is a name from ``lendlake.plans.jobs`` (for example overdue_loans) and
PATH the library folder.  With --out the result is written as Parquet
(never over an existing folder); otherwise the first rows are shown.

Maintenance on a versioned table store:

    python -m lendlake store init STORE FOLDER
    python -m lendlake store daily STORE [--as-of TIME]
    python -m lendlake store import STORE
    python -m lendlake store seed STORE
    python -m lendlake store expire STORE [--as-of TIME] [--days N]
    python -m lendlake store purge STORE --name SNAPSHOT
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from lendlake.plans import jobs
from lendlake.session import configure


def _value(text: str):
    for convert in (int, float):
        try:
            return convert(text)
        except ValueError:
            pass
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    return text


def store_main(argv) -> None:
    from lendlake.plans import apply
    from lendlake.sources.store import TableStore

    parser = argparse.ArgumentParser(prog="lendlake store")
    parser.add_argument("action", choices=["init", "daily", "import", "seed", "expire", "purge"])
    parser.add_argument("store")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--days", type=int, default=90)
    parser.add_argument("--name")
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"lendlake-{args.action}")).getOrCreate()
    store = TableStore(spark, args.store)
    if args.action == "init":
        if not args.folder:
            parser.error("init needs the library FOLDER")
        version = store.initialise_from(args.folder)
    elif args.action == "daily":
        version = apply.daily_run(store, args.as_of)[-1]
    elif args.action == "import":
        version = apply.import_and_publish(store)
    elif args.action == "seed":
        version = apply.seed_and_publish(store, args.as_of)
    elif args.action == "expire":
        version = apply.expire_and_publish(store, args.as_of, args.days)
    else:
        if not args.name:
            parser.error("purge needs --name, under which the tables before it are kept")
        version = apply.purge_and_publish(store, args.name)
    print(f"published version {version}")


def main(argv=None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] == "store":
        store_main(argv[1:])
        return
    names = sorted(n for n, f in vars(jobs).items() if inspect.isfunction(f) and (
        hasattr(f, "__wrapped__") or (f.__module__ == jobs.__name__ and n != "on_library")))
    parser = argparse.ArgumentParser(prog="lendlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=names)
    parser.add_argument("path")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = configure(SparkSession.builder.appName(f"lendlake-{args.job}")).getOrCreate()
    df = getattr(jobs, args.job)(spark, args.path, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
