"""Run one job over a landing folder from the command line.

    python -m storepulse app_kpis /data/landing --out /data/out/app_kpis
    python -m storepulse top_by_volume /data/landing --show 10
    python -m storepulse --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from storepulse import jobs


def job_names() -> list[str]:
    """Jobs callable as ``(spark, landing_dir)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        signature = inspect.signature(fn)
        if (
            fn.__module__ == jobs.__name__
            and list(signature.parameters)[:2] == ["spark", "landing_dir"]
            and signature.return_annotation == "DataFrame"
            and not name.startswith("_")
        ):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="storepulse", description="Run a storepulse job over a landing folder.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("landing", nargs="?", help="folder with search_hits, app_listings and review_lines")
    parser.add_argument("--out", help="write the result as Parquet here, a new folder")
    parser.add_argument("--tables", dest="out_dir", help="lasting folder of the tables that the job writes")
    parser.add_argument("--hits", dest="k", type=int, help="ingest: hits taken of each search")
    parser.add_argument("--cap", type=int, help="ingest: reviews landed per app")
    parser.add_argument("--pinned", help="app ID that is always covered")
    parser.add_argument("--single", action="store_true", default=None, help="ingest: cover the pinned app alone")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the session's")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.landing:
        parser.error("give a job from --list and a landing folder")

    job = getattr(jobs, args.job)
    names = ("out_dir", "k", "cap", "pinned", "single")
    given = {name: getattr(args, name) for name in names if getattr(args, name) is not None}
    if unknown := given.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")

    from storepulse.session import build_session

    spark = build_session(app_name=f"storepulse-{args.job}", master=args.master)
    result = job(spark, args.landing, **given)
    if args.out:
        result.write.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
