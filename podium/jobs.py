"""Command-line entry points for the batch roster jobs.

Run with ``spark-submit``, shipping the package alongside, for example::

    spark-submit --py-files podium.zip podium/jobs.py reports \\
        --input hdfs:///rosters/incoming --output-root hdfs:///rosters/reports \\
        --as-of 2024-07-26 --share-files 8

or, where the package is installed, ``python -m podium.jobs reports ...``.

``reports`` runs the ten roster jobs over a folder of roster text files (or
a ``roster_lines`` Parquet table with ``--format parquet``) and writes one
folder per job. ``quarantine`` splits roster lines into a quarantine table
of failing lines with reasons and a clean table of athlete fields, and logs
the count per reason. ``upsert-roster`` merges newly arrived roster line
files into the current roster, one row per athlete code. ``fit-weights``
saves the per-gender weight-on-height line and ``impute-weights`` applies a
saved line to athletes without a usable weight. ``parse-csv`` cuts roster
files into named fields and saves them. ``nightly-load`` does a night's whole
work: it checks the lines that came in since the last load, sets bad ones aside,
updates the current roster and rebuilds the reports, or changes nothing at all.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.values import GAMES_OPENING_DAY
from podium.plans import quality, statistics
from podium.plans.nightly_load import load_night
from podium.plans.roster_runner import run_roster_jobs
from podium.session import build_session
from podium.sinks.text import guard_output
from podium.sources.text_files import read_roster_csv, read_roster_text
from podium.streaming.roster_stream import run_stream_report

log = logging.getLogger("podium.jobs")


def read_lines(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Roster lines from text files or from a ``roster_lines`` Parquet table."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    return read_roster_text(spark, path)


def run_quarantine(
    spark: SparkSession, lines: DataFrame, input_path: str, quarantine_out: str, clean_out: str
) -> dict[str, int]:
    """Write failing lines with reasons and passing lines' fields; return counts per reason.

    The counts are read back from the written quarantine table, which is
    small next to the input, rather than by scanning the input again.
    """
    guard_output(quarantine_out, input_path)
    guard_output(clean_out, input_path, quarantine_out)
    with_ids = lines
    for name, value in (("line_id", F.monotonically_increasing_id()), ("line_no", F.lit(None).cast("int"))):
        if name not in with_ids.columns:
            with_ids = with_ids.withColumn(name, value)
    quality.quarantine_bad_lines(with_ids).write.mode("overwrite").parquet(quarantine_out)
    quality.clean_athlete_lines(with_ids).write.mode("overwrite").parquet(clean_out)
    counts = {
        r["reason"]: r["count"]
        for r in spark.read.parquet(quarantine_out).groupBy("reason").count().collect()
    }
    for reason in quality.REASONS:
        log.info("quarantined %s lines: %d", reason, counts.get(reason, 0))
    return counts


def save_weight_fit(spark: SparkSession, athletes_path: str, fit_out: str) -> str:
    """Fit weight on height per gender over the snapshot and save the coefficients.

    The saved table (one row per recognised gender) is what
    ``impute-weights`` applies, so estimates stay fixed until the fit is
    refreshed.
    """
    guard_output(fit_out, athletes_path)
    statistics.weight_on_height_fit(spark.read.parquet(athletes_path)).write.mode("overwrite").parquet(fit_out)
    return fit_out


def upsert_roster(
    spark: SparkSession, arrivals: str, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Merge every roster file not yet processed into the current roster and return it.

    Files are taken from ``arrivals`` in batches; the stream checkpoint in
    ``work_dir`` records which files were merged, so a rerun after a stop
    merges no file twice and ends with the same table as one pass over all
    lines. Within a batch and across batches, the line with the latest
    ``loaded_at`` (larger ``line_id`` on a tie) wins for each code.
    """
    return run_stream_report(spark, "current_roster_stream", arrivals, work_dir, files_per_batch)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="podium.jobs")
    sub = parser.add_subparsers(dest="command", required=True)
    csv = sub.add_parser("parse-csv", help="cut roster files into named fields, honouring quoted commas")
    csv.add_argument("--input", required=True)
    csv.add_argument("--out", required=True, help="folder for the fields as Parquet")
    rep = sub.add_parser("reports", help="run the ten roster jobs")
    rep.add_argument("--input", required=True)
    rep.add_argument("--format", choices=("text", "parquet"), default="text")
    rep.add_argument("--output-root", required=True)
    rep.add_argument("--as-of", default=GAMES_OPENING_DAY)
    rep.add_argument("--share-files", type=int, default=1)
    qua = sub.add_parser("quarantine", help="split roster lines into quarantine and clean tables")
    qua.add_argument("--input", required=True)
    qua.add_argument("--format", choices=("text", "parquet"), default="text")
    qua.add_argument("--quarantine-out", required=True)
    qua.add_argument("--clean-out", required=True)
    ups = sub.add_parser("upsert-roster", help="merge newly arrived roster files into the current roster")
    ups.add_argument("--input", required=True, help="folder where roster_lines Parquet files arrive")
    ups.add_argument("--work", required=True, help="folder for the checkpoint and current-roster versions")
    ups.add_argument("--files-per-batch", type=int, default=None)
    fit = sub.add_parser("fit-weights", help="fit weight on height per gender and save the coefficients")
    fit.add_argument("--athletes", required=True, help="athlete snapshot as Parquet")
    fit.add_argument("--fit-out", required=True)
    imp = sub.add_parser("impute-weights", help="estimate missing weights with saved coefficients")
    imp.add_argument("--athletes", required=True, help="athlete snapshot as Parquet")
    imp.add_argument("--fit", required=True, help="coefficients saved by fit-weights")
    imp.add_argument("--out", required=True)
    nig = sub.add_parser("nightly-load", help="load the lines that came in since the last load")
    nig.add_argument("--input", required=True, help="roster_lines table as Parquet")
    nig.add_argument("--work", required=True, help="folder for the ledger and the loaded tables")
    nig.add_argument("--until", type=dt.datetime.fromisoformat, help="load lines that came in before this time (UTC)")
    nig.add_argument("--as-of", default=GAMES_OPENING_DAY)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = build_session("podium-" + args.command)
    if args.command == "parse-csv":
        guard_output(args.out, args.input)
        read_roster_csv(spark, args.input).write.mode("overwrite").parquet(args.out)
        return 0
    if args.command == "fit-weights":
        save_weight_fit(spark, args.athletes, args.fit_out)
        return 0
    if args.command == "impute-weights":
        guard_output(args.out, args.athletes, args.fit)
        athletes = spark.read.parquet(args.athletes)
        fitted = spark.read.parquet(args.fit)
        statistics.impute_missing_weight(athletes, fitted).write.mode("overwrite").parquet(args.out)
        return 0
    if args.command == "upsert-roster":
        current = upsert_roster(spark, args.input, args.work, args.files_per_batch)
        log.info("current roster holds %d athlete codes", current.count())
        return 0
    if args.command == "nightly-load":
        if not load_night(spark, args.input, args.work, args.until, args.as_of):
            log.info("no new lines in %s", args.input)
        return 0
    lines = read_lines(spark, args.input, args.format)
    if args.command == "reports":
        out = run_roster_jobs(spark, lines, args.input, args.output_root, args.as_of, args.share_files)
        for job, path in out.items():
            log.info("%s written to %s", job, path)
    else:
        run_quarantine(spark, lines, args.input, args.quarantine_out, args.clean_out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
