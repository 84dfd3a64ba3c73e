"""Command line: run the main jobs on a folder of corpus tables.

    python -m trigrove build   --tables /data/corpus --source records --output /data/kb
    python -m trigrove build   --files /data/lines --layout sequence --output /data/kb
    python -m trigrove stream  --landing /data/incoming --output /data/kb-live
    python -m trigrove report  --tables /data/corpus --job prediction_hit_rate

``build`` runs the restartable build (stage tables, ordered text model) and
prints ``N``; rerun it with the same arguments to resume. It reads a folder of
tables or, with ``--files``, raw corpus lines in sequence or text files. ``stream`` keeps
counts, statistics and the published model current as raw line files arrive.
``report`` runs any job of ``trigrove.plans.jobs`` and shows its rows.
"""

from __future__ import annotations

import argparse

from trigrove.functions import DEFAULT_SEED
from trigrove.operators.records import document_occurrences
from trigrove.plans import jobs
from trigrove.plans.maintenance import build_lines_model
from trigrove.plans.runner import run_model_build
from trigrove.session import build_session
from trigrove.sources import tables
from trigrove.sources.text import read_corpus
from trigrove.streaming.corpus import CorpusStream, line_stream


def _build(args: argparse.Namespace) -> None:
    spark = build_session(app_name="trigrove-build")
    if args.files or args.source == "lines":
        if args.files:
            lines = read_corpus(spark, args.files, args.layout)
        else:
            lines = tables.corpus_lines(spark, args.tables)
        report = build_lines_model(spark, lines, args.output, args.seed, args.strict, args.files)
    else:
        if args.source == "records":
            records = tables.corpus_records(spark, args.tables)
        else:
            docs = tables.documents(spark, args.tables, args.spread).select("doc_id", "text")
            records = document_occurrences(docs)
        on_bad_count = "raise" if args.strict else "skip"
        report = run_model_build(spark, records, args.output, args.seed, on_bad_count)
    print(f"N={report.n_total} model={report.model_path} reused={','.join(report.reused)}")


def _stream(args: argparse.Namespace) -> None:
    spark = build_session(app_name="trigrove-stream")
    stream = CorpusStream(spark, args.output, seed=args.seed, refresh_model=True)
    query = stream.start(
        line_stream(spark, args.landing, args.files_per_batch),
        f"{args.output.rstrip('/')}/_checkpoint",
        available_now=args.once,
    )
    query.awaitTermination()


def _report(args: argparse.Namespace) -> None:
    spark = build_session(app_name="trigrove-report")
    getattr(jobs, args.job)(spark, args.tables).show(args.rows, truncate=False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trigrove", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    build = sub.add_parser("build", help="restartable model build")
    given = build.add_mutually_exclusive_group(required=True)
    given.add_argument("--tables", help="folder of the corpus Parquet tables")
    given.add_argument("--files", help="corpus files of raw lines")
    build.add_argument("--layout", choices=("sequence", "text"), default="sequence", help="layout of --files")
    build.add_argument("--source", choices=("records", "lines", "documents"), default="records")
    build.add_argument("--output", required=True)
    build.add_argument("--seed", type=int, default=DEFAULT_SEED)
    build.add_argument("--strict", action="store_true", help="fail on any unusable count")
    build.add_argument(
        "--spread", type=int, help="deal documents out to so many partitions before tokenising"
    )
    build.set_defaults(run=_build)

    stream = sub.add_parser("stream", help="incremental build over arriving line files")
    stream.add_argument("--landing", required=True, help="folder where Parquet line files arrive")
    stream.add_argument("--output", required=True)
    stream.add_argument("--seed", type=int, default=DEFAULT_SEED)
    stream.add_argument("--files-per-batch", type=int, default=None)
    stream.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    stream.set_defaults(run=_stream)

    report = sub.add_parser("report", help="show the rows of one job")
    report.add_argument("--tables", required=True)
    report.add_argument("--job", required=True)
    report.add_argument("--rows", type=int, default=20)
    report.set_defaults(run=_report)

    args = parser.parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main()
