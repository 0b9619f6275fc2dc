"""Command line for the pipeline's jobs: ``python -m loanlake <job> [options]``.

Each job builds a session with the recommended settings (or joins the one
spark-submit started) and runs one stage:

    clean-reports      raw workbooks -> cleaned workbooks, and the rejects
    consolidate        raw workbooks -> published activity table (staged, verified)
    publish-directory  directory workbooks -> messages on the topic
    ingest-directory   topic -> landed directory table (runs until stopped)
    enrich             activity + landed directory -> enriched table, with backups
    metrics            enriched table -> metric tables, with backups
"""

from __future__ import annotations

import argparse
import datetime as _dt
import sys

from loanlake.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m loanlake", description=__doc__.split("\n\n")[0])
    jobs = p.add_subparsers(dest="job", required=True)

    j = jobs.add_parser("clean-reports", help="clean every report workbook of a raw folder")
    j.add_argument("--raw", required=True)
    j.add_argument("--cleaned", required=True)
    j.add_argument("--rejects", help="new table of rejected workbooks; by default beside the cleaned folder, named by run time")

    j = jobs.add_parser("consolidate", help="publish the activity table from the raw workbooks")
    j.add_argument("--raw", required=True)
    j.add_argument("--target", required=True)
    j.add_argument("--backup", required=True)

    j = jobs.add_parser("publish-directory", help="send the directory workbooks' rows to the topic")
    j.add_argument("--workbooks", required=True)
    j.add_argument("--topic", default="school_directory")
    j.add_argument("--bootstrap-servers")
    j.add_argument("--transport", help="folder of a file transport instead of Kafka")

    j = jobs.add_parser("ingest-directory", help="land the topic as Parquet, every 10 seconds, until stopped")
    j.add_argument("--topic", default="school_directory")
    j.add_argument("--bootstrap-servers")
    j.add_argument("--transport", help="folder of a file transport instead of Kafka")
    j.add_argument("--starting-offsets", default="latest")
    j.add_argument("--sink", required=True)
    j.add_argument("--checkpoint", required=True)

    j = jobs.add_parser("enrich", help="add school addresses to the activity table")
    j.add_argument("--activity", required=True)
    j.add_argument("--directory", required=True)
    j.add_argument("--output", required=True)
    j.add_argument("--input-backup", required=True)
    j.add_argument("--output-backup", required=True)
    which = j.add_mutually_exclusive_group()
    which.add_argument("--latest-directory", action="store_true", help="join only the latest directory row per school")
    which.add_argument("--as-of-quarter", action="store_true", help="join the address a school had when the quarter ended")

    j = jobs.add_parser("metrics", help="compute and store the metrics of an enriched table")
    j.add_argument("--enriched", required=True)
    j.add_argument("--metrics", required=True)
    j.add_argument("--backup", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"loanlake-{args.job}")
    if args.job == "clean-reports":
        from loanlake.operators.storage import run_stamp, store_skipped
        from loanlake.plans.reports import run_clean_reports

        manifest, rejects = run_clean_reports(spark, args.raw, args.cleaned)
        print(f"{manifest.count()} workbooks written to {args.cleaned}")
        store_skipped(rejects, args.rejects or f"{args.cleaned.rstrip('/')}_rejects/{run_stamp(_dt.datetime.now(_dt.timezone.utc))}")
    elif args.job == "consolidate":
        from loanlake.plans.reports import run_consolidate_folder

        written, read_back = run_consolidate_folder(spark, args.raw, args.target, args.backup)
        print(f"published {written} rows (read back {read_back}) to {args.target}")
    elif args.job == "publish-directory":
        from loanlake.streaming.jobs import run_publish_directory

        sent = run_publish_directory(spark, args.workbooks, args.topic, args.transport, args.bootstrap_servers)
        print(f"sent {sent.count()} messages to {args.topic}")
    elif args.job == "ingest-directory":
        from loanlake.sources.messages import TopicSource
        from loanlake.streaming.ingest import run_directory_ingest

        source = TopicSource(topic=args.topic, bootstrap_servers=args.bootstrap_servers, folder=args.transport,
                             starting_offsets=args.starting_offsets)
        run_directory_ingest(spark, source, args.sink, args.checkpoint)
    elif args.job == "enrich":
        from loanlake.plans.enrichment import run_enrichment

        out = run_enrichment(spark, args.activity, args.directory, args.output, args.input_backup,
                             args.output_backup, latest_directory=args.latest_directory, as_of_quarter=args.as_of_quarter)
        print(f"enriched table {args.output}: {out.count()} rows")
    elif args.job == "metrics":
        from loanlake.plans.metrics import materialize_metrics

        materialize_metrics(spark, args.enriched, args.metrics, args.backup).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
