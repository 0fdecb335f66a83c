"""Command-line entry for the staged jobs.

    python -m policylens staged-run   <exports> <base>
    python -m policylens resume       <exports> <base>
    python -m policylens country      <exports> <output>
    python -m policylens cohort       <lockdown|control> <country-folder> <output>
    python -m policylens top-states   <cohort-folder> <counts-folder> <ranking-folder>
    python -m policylens incremental  <exports> <base>
    python -m policylens withdraw     <base> [--drop <time of the files>]
    python -m policylens query        <name> <tables> [--output <folder>]
    python -m policylens stream       <job> <exports> <output> <checkpoint> [--continuous]

Exits 0 on success and non-zero when a stage fails; a failing stage stops
the run before any later stage starts.
"""

from __future__ import annotations

import argparse
import datetime
import inspect
import sys

from policylens.config import build_session
from policylens.schema import DEFAULT_COUNTRY

# Streaming jobs by command-line name (functions of policylens.streaming.jobs).
STREAM_JOBS = {
    "country": "start_country_extract",
    "control-counts": "start_control_counts",
    "top-states": "start_top_control_states",
    "lockdown-by-date": "start_lockdown_by_date",
    "cohorts": "start_cohorts",
    "new-lockdown-states": "start_new_lockdown_states",
    "silent-states": "start_silent_states",
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="policylens")
    parser.add_argument("--country", default=DEFAULT_COUNTRY)
    parser.add_argument("-k", type=int, help="length of a ranking, where the command or query makes one")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("staged-run", "resume", "incremental"):
        p = sub.add_parser(name)
        p.add_argument("exports")
        p.add_argument("base")
    p = sub.add_parser("withdraw")
    p.add_argument("base")
    p.add_argument("--drop", type=datetime.datetime.fromisoformat, help="drop time; by default the largest drop's")
    p = sub.add_parser("country")
    p.add_argument("exports")
    p.add_argument("output")
    p = sub.add_parser("cohort")
    p.add_argument("cohort", choices=("lockdown", "control"))
    p.add_argument("country_folder")
    p.add_argument("output")
    p = sub.add_parser("top-states")
    p.add_argument("cohort_folder")
    p.add_argument("counts_folder")
    p.add_argument("ranking_folder")
    p = sub.add_parser("query")
    p.add_argument("name")
    p.add_argument("tables")
    p.add_argument("--output", help="store the result as Parquet here instead of printing it")
    p = sub.add_parser("stream")
    p.add_argument("job", choices=sorted(STREAM_JOBS))
    p.add_argument("exports")
    p.add_argument("output")
    p.add_argument("checkpoint")
    p.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    args = parser.parse_args(argv)

    from policylens.plans import incremental, jobs

    size = {} if args.k is None else {"k": args.k}
    spark = build_session("policylens-" + args.command)
    try:
        if args.command == "staged-run":
            result = jobs.staged_run(spark, args.exports, args.base, args.country, **size)
        elif args.command == "resume":
            result = jobs.resume_staged_run(spark, args.exports, args.base, args.country, **size)
        elif args.command == "incremental":
            result = incremental.incremental_run(spark, args.exports, args.base, args.country, **size)
        elif args.command == "withdraw":
            result = incremental.withdraw_drop(spark, args.base, args.drop, **size)
        elif args.command == "country":
            jobs.extract_country(spark, args.exports, args.output, args.country)
            result = None
        elif args.command == "query":
            result = _run_query(spark, args)
        elif args.command == "stream":
            _run_stream(spark, args)
            result = None
        elif args.command == "cohort":
            jobs.extract_cohort(spark, args.country_folder, args.output, args.cohort)
            result = None
        else:
            result = jobs.rank_cohort(spark, args.cohort_folder, args.counts_folder, args.ranking_folder, **size)
        if result is not None:
            for row in result.collect():
                print("\t".join("" if v is None else str(v) for v in row))
    except Exception as exc:
        print(f"policylens {args.command} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


def _options(query, args) -> dict[str, str | int]:
    """``--country`` and ``-k`` for queries and streams that take them; for others they must not be given."""
    given = {"country": args.country} if args.country != DEFAULT_COUNTRY else {}
    if args.k is not None:
        given["k"] = args.k
    for name in given:
        if name not in inspect.signature(query).parameters:
            raise ValueError(f"{query.__name__} takes no {name}")
    return given


def _run_query(spark, args):
    from policylens.catalog import BATCH_QUERIES, STORING_QUERIES

    if args.name in STORING_QUERIES:
        query = STORING_QUERIES[args.name]
        return query(spark, args.tables, args.output, **_options(query, args))
    if args.name not in BATCH_QUERIES:
        raise KeyError(f"unknown query {args.name}; known: {', '.join(sorted(BATCH_QUERIES) + sorted(STORING_QUERIES))}")
    query = BATCH_QUERIES[args.name]
    df = query(spark, args.tables, **_options(query, args))
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
        return None
    return df


def _run_stream(spark, args) -> None:
    from policylens.streaming import jobs as streams
    from policylens.streaming.sources import run_until_caught_up

    start = getattr(streams, STREAM_JOBS[args.job])
    started = start(spark, args.exports, args.output, args.checkpoint, trigger_once=not args.continuous, **_options(start, args))
    for query in started if isinstance(started, list) else [started]:
        run_until_caught_up(query)


if __name__ == "__main__":
    sys.exit(main())
