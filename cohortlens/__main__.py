"""Command line: run one named job over a table folder and write its result.

    spark-submit --py-files cohortlens.zip -m cohortlens load_profiles \\
        --tables hdfs:///data/cohorts --output hdfs:///data/flat_profiles

    python -m cohortlens resume_extract_cohorts --tables ... --job-dir ... --output ...
    python -m cohortlens --list

The result is written as Parquet (``--format`` picks another Spark format).
Jobs that write their own outputs (loads, extracts, collection rewrites)
also place those under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cohortlens import queries


def available() -> dict:
    """Public (spark, table_dir) functions of :mod:`cohortlens.queries`."""
    out = {}
    for name, fn in vars(queries).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "table_dir"]:
            out[name.removesuffix("_query")] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    jobs = available()
    parser = argparse.ArgumentParser(prog="cohortlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("--tables", help="folder with one Parquet dataset per table")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--job-dir", help="where jobs that write (loads, extracts, sinks) put "
                        "their outputs; required to resume an interrupted extract")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if not args.tables or not args.output:
        parser.error("--tables and --output are required to run a job")
    from cohortlens.session import build_session
    spark = build_session()
    fn = jobs[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if "out_dir" in params:
        if args.job_dir:
            kwargs["out_dir"] = args.job_dir
        elif params["out_dir"].default is inspect.Parameter.empty:
            parser.error(f"{args.job} needs --job-dir")
    result = fn(spark, args.tables, **kwargs)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
