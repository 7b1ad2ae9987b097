"""Run one job over a folder of tables: ``python -m pomill JOB BASE_DIR [--out PATH] [--show N]``.

The job's rows are written as Parquet to ``--out`` (a new folder) or, without
it, the first ``--show`` rows are printed. ``--ref-width``, ``--invoice-prefix``,
``--start`` and ``--end`` set what a job would otherwise take by default. Jobs are the functions of
:mod:`pomill.plans.extract_jobs`, :mod:`pomill.plans.model_jobs` and
:mod:`pomill.plans.stream_jobs`.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from pomill.plans import extract_jobs, model_jobs, stream_jobs

MODULES = (extract_jobs, model_jobs, stream_jobs)
#: Settings that some jobs take, with their types and meanings.
OPTIONS = {
    "ref_width": (int, "characters of a header's order reference"),
    "invoice_prefix": (int, "characters of an invoice reference to report"),
    "start": (str, "first day of the period, as 2022-01-31"),
    "end": (str, "last day of the period"),
}


def jobs() -> dict:
    """Every public job function, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base"] and set(params[2:]) <= set(OPTIONS):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m pomill", description="Run one purchase-order job over a folder of tables.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("base_dir")
    parser.add_argument("--out", help="write the rows as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    for name, (kind, meaning) in OPTIONS.items():
        parser.add_argument("--" + name.replace("_", "-"), type=kind, help=meaning)
    args = parser.parse_args(argv)
    given = {name: getattr(args, name) for name in OPTIONS if getattr(args, name) is not None}
    unknown = sorted(given.keys() - inspect.signature(known[args.job]).parameters.keys())
    if unknown:
        parser.error(f"{args.job} does not take {', '.join(unknown)}")
    spark = SparkSession.builder.appName(f"pomill-{args.job}").getOrCreate()
    df = known[args.job](spark, args.base_dir, **given)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
