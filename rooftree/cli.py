"""Command-line interface with one subcommand per job, all configured by a single JSON file.

Each job prints the first rows of its output, followed by its metrics as one line of JSON. On invalid
configuration or input, it prints the error to stderr and exits with status 1.
"""

from __future__ import annotations

import json
import logging
import pkgutil
import shlex
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rooftree.config import JobConfig, build_session
from rooftree.errors import ConfigError, NoPublishedVersionError, RooftreeError
from rooftree.models.recognisers import CommandRecogniser, GlyphRecogniser
from rooftree.operators.extraction import Recogniser
from rooftree.operators.word_index import find_scans
from rooftree.plans import (
    catch_up,
    etl,
    history,
    ingest,
    ocr,
    refresh,
    samples,
    training,
    update,
)
from rooftree.plans.incremental import IncrementalEtl
from rooftree.plans.outcome import JobResult, report_job_result
from rooftree.queries.catalogue import get_all_queries
from rooftree.schema import IMAGE_FILES, STREAM_COLUMNS, FileSet
from rooftree.sources.filesystem import ensure_no_path_overlap
from rooftree.sources.objects import ensure_no_file_set_overlap, list_objects
from rooftree.sources.scratch import make_scratch_path
from rooftree.sources.tables import write_table
from rooftree.streaming.base import StreamJob
from rooftree.streaming.feed import DailyMonitor, FeedEnrichment, PriceTracker
from rooftree.streaming.scans import BucketOcrStreamJob
from rooftree.streaming.sources import read_parquet_stream
from rooftree.streaming.updates import HistoryUpsertJob, ModelScoringJob

Handler = Callable[[SparkSession, JobConfig, Namespace], JobResult]

# Argparse settings for every argument used by the subcommands.
OPTIONS: dict[str, dict[str, Any]] = {
    "name": {
        "choices": list(get_all_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "output": {"help": "where to write"},
    "--output": {"help": "where to write, if not to the job's usual place"},
    "table": {"help": "the table to read"},
    "words": {
        "nargs": "+",
        "metavar": "WORD",
        "help": "the words that a scan must all hold",
    },
    "--feed": {
        "metavar": "KEY",
        "help": "read the feed from this object or folder of the bucket",
    },
    "--locations": {
        "metavar": "KEY",
        "help": "read the locations from this object or folder of the bucket",
    },
    "--history": {
        "metavar": "KEY",
        "help": "read the history from this object or folder of the bucket",
    },
    "--updates": {
        "metavar": "KEY",
        "help": "read the updates from this object or folder of the bucket",
    },
    "--listings": {
        "metavar": "KEY",
        "help": "read the listings from this object or folder of the bucket",
    },
    "--by-header": {
        "action": "store_true",
        "help": "take the columns from each file's header, not by position",
    },
    "--max-rows-per-file": {
        "type": int,
        "metavar": "N",
        "help": "write a range of more rows as several files",
    },
    "--save-model": {"metavar": "PATH", "help": "where to save the fitted model"},
    "--model": {"required": True, "metavar": "PATH", "help": "a saved price model"},
    "--config": {
        "default": "config.json",
        "help": "the JSON config (default: %(default)s)",
    },
    "--show": {
        "type": int,
        "default": 5,
        "metavar": "N",
        "help": "rows to print (default: %(default)s)",
    },
    "--rows": {
        "type": int,
        "default": 100_000,
        "help": "houses to make up (default: %(default)s)",
    },
    "--first-id": {
        "type": int,
        "default": 0,
        "help": "the first house's id (default: %(default)s)",
    },
    "--files": {
        "type": int,
        "default": 256,
        "help": "files to write (default: %(default)s)",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "help": "take only files that arrived before this UTC time",
    },
    "--max-batches": {
        "type": int,
        "metavar": "N",
        "help": "stop after this many batches",
    },
    "--pattern": {
        "default": IMAGE_FILES.pattern,
        "help": "the objects to read (default: %(default)s)",
    },
    "--glyphs": {
        "metavar": "PATH",
        "help": "recognise with this glyph table instead of the usual one",
    },
    "--engine": {
        "metavar": "COMMAND",
        "help": "recognise with a program, such as 'tesseract stdin stdout'",
    },
    "--recogniser": {
        "metavar": "MODULE:FUNCTION",
        "help": "recognise with a function from bytes to text",
    },
    "--landing": {
        "required": True,
        "metavar": "PATH",
        "help": "the folder in which Parquet files arrive",
    },
    "--interval": {
        "help": "keep running, with a batch at every interval, such as '1 minute'"
    },
}

COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rooftree").setLevel(logging.INFO)
    try:
        config = JobConfig.load(args.config)
        result = args.handler(
            build_session(f"rooftree {args.command}", config.session_settings),
            config,
            args,
        )
    except (RooftreeError, FileExistsError, AnalysisException) as error:
        print(f"rooftree {args.command}: {error}", file=sys.stderr)
        return 1
    if args.show:
        result.rows.show(args.show, truncate=60)
    print(json.dumps(result.figures))
    return 0


def build_parser() -> ArgumentParser:
    """Build an argument parser with one subcommand per entry in ``COMMANDS``."""
    parser = ArgumentParser(
        prog="rooftree", description="Spark jobs for house listings and scanned paper."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in (*options, "--config", "--show"):
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _register_command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, options
        return handler

    return register


@_register_command("sample-history", "--rows", "--first-id", "--files")
def _generate_sample_history(
    spark: SparkSession, config: JobConfig, args: Namespace
) -> JobResult:
    """Write a synthetic location list and history to the bucket."""
    return samples.write_sample_history(_generate_sample_ids(spark, args), config)


@_register_command("sample-feed", "--rows", "--first-id", "--files")
def _generate_sample_feed(
    spark: SparkSession, config: JobConfig, args: Namespace
) -> JobResult:
    """Write a synthetic feed to the bucket."""
    return samples.write_sample_feed(_generate_sample_ids(spark, args), config)


def _generate_sample_ids(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.range(
        args.first_id, args.first_id + args.rows, numPartitions=args.files
    )


@_register_command("list")
def _list_objects(spark: SparkSession, config: JobConfig, args: Namespace) -> JobResult:
    """List the objects in the bucket."""
    objects_df = list_objects(spark, config.bucket)
    totals = objects_df.selectExpr(
        "count(*) as n_objects", "zeroifnull(sum(n_bytes)) as n_bytes"
    ).first()
    return report_job_result("list", objects_df.orderBy("path"), **totals.asDict())


@_register_command("validate", "--output")
def _validate(spark: SparkSession, config: JobConfig, args: Namespace) -> JobResult:
    """Validate the feed files, writing valid records to a typed table and quarantining the rest."""
    return ingest.validate_feed(spark, config, args.output)


@_register_command("load", "--output")
def _load(spark: SparkSession, config: JobConfig, args: Namespace) -> JobResult:
    """Load the feed files into a typed table, mapping columns by position."""
    return ingest.load_feed(spark, config, args.output)


@_register_command("load-repaired", "--output")
def _load_repaired(
    spark: SparkSession, config: JobConfig, args: Namespace
) -> JobResult:
    """Load the feed files, mapping columns by header and repairing nonstandard number formats."""
    return ingest.load_repaired_feed(spark, config, args.output)


@_register_command("etl", "--output", "--feed", "--locations", "--by-header")
def _etl(spark: SparkSession, config: JobConfig, args: Namespace) -> JobResult:
    """Filter the feed to houses at known locations and write the enriched CSV dataset."""
    return etl.run_etl(
        spark, config, args.output, args.feed, args.locations, args.by_header
    )


@_register_command("update", "--output", "--history", "--updates", "--by-header")
def _update(spark: SparkSession, config: JobConfig, args: Namespace) -> JobResult:
    """Merge the enriched CSV dataset into the history and write the merged CSV dataset."""
    return update.run_update(
        spark, config, args.output, args.history, args.updates, args.by_header
    )


@_register_command(
    "merge-delivery", "--feed", "--locations", "--history", "--by-header"
)
def _merge_delivery(
    spark: SparkSession, config: JobConfig, args: Namespace
) -> JobResult:
    """Validate the inputs of the etl and update jobs, then run both in order."""
    return update.merge_delivery(
        spark, config, args.feed, args.locations, args.history, args.by_header
    )


@_register_command("train", "--save-model", "--listings", "--by-header")
def _train(spark: SparkSession, config: JobConfig, args: Namespace) -> JobResult:
    """Train the random forest price model on the merged CSV dataset and report its test error."""
    return training.run_training(
        spark, config, args.save_model, args.listings, args.by_header
    )


@_register_command(
    "ocr", "--pattern", "--glyphs", "--engine", "--recogniser", "--output"
)
def _ocr(spark: SparkSession, config: JobConfig, args: Namespace) -> JobResult:
    """Run OCR on the images in the bucket."""
    recogniser = _recogniser(spark, config, args)
    return ocr.run_ocr(
        spark,
        config,
        recogniser,
        args.pattern,
        args.output,
        per_content=bool(args.engine),
    )


def _recogniser(spark: SparkSession, config: JobConfig, args: Namespace) -> Recogniser:
    if sum(map(bool, (args.glyphs, args.engine, args.recogniser))) > 1:
        raise ConfigError("give only one of --glyphs, --engine and --recogniser")
    if args.recogniser:
        try:
            return pkgutil.resolve_name(args.recogniser)
        except (ImportError, AttributeError, ValueError) as error:
            raise ConfigError(
                f"cannot load the recogniser {args.recogniser}: {error}"
            ) from error
    if args.engine:
        engine = CommandRecogniser(shlex.split(args.engine))
        if not engine.is_installed(spark):
            raise ConfigError(f"{engine.command[0]} is not installed on the executors")
        return engine
    return GlyphRecogniser.from_table(
        spark.read.parquet(args.glyphs or config.table("glyphs"))
    )


@_register_command("index", "table", "output")
def _index(spark: SparkSession, config: JobConfig, args: Namespace) -> JobResult:
    """Build a word index from the output of the ocr job."""
    ensure_no_path_overlap(spark, args.output, [args.table])
    return ocr.build_word_index(spark.read.parquet(args.table), args.output)


@_register_command("search", "table", "words")
def _search(spark: SparkSession, config: JobConfig, args: Namespace) -> JobResult:
    """Search a saved index for scans that contain all of the given words."""
    matches_df = find_scans(spark.read.parquet(args.table), args.words)
    return report_job_result(
        "search",
        matches_df.orderBy(matches_df["n_times"].desc(), "path"),
        n_scans=matches_df.count(),
    )


@_register_command("train-recogniser", "output")
def _train_recogniser(
    spark: SparkSession, config: JobConfig, args: Namespace
) -> JobResult:
    """Learn a glyph table from the transcribed scans."""
    input_paths = [config.table("scans"), config.table("scan_transcripts")]
    ensure_no_path_overlap(spark, args.output, input_paths)
    return ocr.train_recogniser(
        *map(spark.read.parquet, input_paths), args.output, config.seed
    )


@_register_command("refresh", "--output")
def _refresh(spark: SparkSession, config: JobConfig, args: Namespace) -> JobResult:
    """Enrich, merge and train on the typed tables, resuming any interrupted run."""
    return refresh.run_refresh(spark, config, args.output)


@_register_command("incremental-etl", "output", "--until")
def _incremental_etl(
    spark: SparkSession, config: JobConfig, args: Namespace
) -> JobResult:
    """Incrementally enrich the feed table, skipping files that were already processed."""
    input_paths = [config.table("houses"), config.table("locations")]
    ensure_no_path_overlap(spark, args.output, input_paths)
    return IncrementalEtl(spark, args.output).run(
        *map(spark.read.parquet, input_paths), args.until
    )


@_register_command("recover-ids", "output")
def _recover_ids(spark: SparkSession, config: JobConfig, args: Namespace) -> JobResult:
    """Write the feed table, filling in missing ids for rows that match exactly one known house."""
    return update.recover_ids(
        spark, config.table("houses"), config.table("house_history"), args.output
    )


@_register_command("merge", "output")
def _merge(spark: SparkSession, config: JobConfig, args: Namespace) -> JobResult:
    """Merge all pending updates into the history and publish the result if it passes reconciliation."""
    input_paths = config.table("house_history"), config.table("house_updates")
    return update.publish_reconciled_merge(spark, *input_paths, args.output)


@_register_command("catch-up", "output", "--max-batches")
def _catch_up(spark: SparkSession, config: JobConfig, args: Namespace) -> JobResult:
    """Merge pending update batches sequentially, publishing a table after each batch."""
    input_paths = config.table("house_history"), config.table("house_updates")
    return catch_up.apply_batches(spark, *input_paths, args.output, args.max_batches)


@_register_command("build-history", "output")
def _build_history(
    spark: SparkSession, config: JobConfig, args: Namespace
) -> JobResult:
    """Write the feed table as history CSV files, with prices from the list price formula."""
    input_paths = config.table("houses"), config.table("locations")
    output_paths = f"{args.output}/data.csv", f"{args.output}/set-aside"
    return history.build_history(spark, *input_paths, *output_paths, config.strict)


@_register_command("build-locations", "output")
def _build_locations(
    spark: SparkSession, config: JobConfig, args: Namespace
) -> JobResult:
    """Rebuild the location list from the ratings stored in the history."""
    return history.build_location_list(
        spark, config.table("house_history"), args.output
    )


@_register_command("export", "output", "--files", "--max-rows-per-file")
def _export(spark: SparkSession, config: JobConfig, args: Namespace) -> JobResult:
    """Export the history as CSV files partitioned into contiguous id ranges."""
    history_path = config.table("house_history")
    return history.export_id_ranges(
        spark, history_path, args.output, args.files, args.max_rows_per_file
    )


@_register_command("features", "output")
def _features(spark: SparkSession, config: JobConfig, args: Namespace) -> JobResult:
    """Write valid history rows as feature vectors and labels, and count the rejected rows."""
    history_path = config.table("house_history")
    ensure_no_path_overlap(spark, args.output, [history_path])
    return _write_outcome(
        training.build_features(spark, history_path, config.strict), args.output
    )


@_register_command("holdout", "output")
def _holdout(spark: SparkSession, config: JobConfig, args: Namespace) -> JobResult:
    """Write valid history rows with predictions from a random forest trained on 60% of them."""
    history_path = config.table("house_history")
    ensure_no_path_overlap(spark, args.output, [history_path])
    return _write_outcome(
        training.predict_holdout(spark, history_path, config.seed, config.strict),
        args.output,
    )


def _write_outcome(result: JobResult, output_path: str) -> JobResult:
    return JobResult(write_table(result.rows, output_path).rows, result.figures)


@_register_command("score", "output", "--model")
def _score(spark: SparkSession, config: JobConfig, args: Namespace) -> JobResult:
    """Score the feed table with a saved price model."""
    return training.score_table(spark, args.model, config.table("houses"), args.output)


@_register_command("stream-enrich", "output", "--landing", "--interval")
def _stream_enrich(
    spark: SparkSession, config: JobConfig, args: Namespace
) -> JobResult:
    """Enrich the feed stream, deduplicating redelivered records."""
    feed_df = _read_landing_stream(spark, args, "houses")
    locations_df = spark.read.parquet(config.table("locations"))
    return _run_streaming_job(
        FeedEnrichment(spark, args.output, locations_df), feed_df, args
    )


@_register_command("stream-monitor", "output", "--landing", "--interval")
def _stream_monitor(
    spark: SparkSession, config: JobConfig, args: Namespace
) -> JobResult:
    """Maintain daily metrics for the feed stream."""
    feed_df = _read_landing_stream(spark, args, "houses")
    locations_df = spark.read.parquet(config.table("locations"))
    return _run_streaming_job(
        DailyMonitor(spark, args.output, locations_df), feed_df, args
    )


@_register_command("stream-prices", "output", "--landing", "--interval")
def _stream_prices(
    spark: SparkSession, config: JobConfig, args: Namespace
) -> JobResult:
    """Track each house's asking prices in the feed stream."""
    return _run_streaming_job(
        PriceTracker(spark, args.output),
        _read_landing_stream(spark, args, "houses"),
        args,
    )


@_register_command("stream-upsert", "output", "--landing", "--interval")
def _stream_upsert(
    spark: SparkSession, config: JobConfig, args: Namespace
) -> JobResult:
    """Upsert streaming updates into a copy of the history."""
    updates_df = _read_landing_stream(spark, args, "house_updates")
    history_df = spark.read.parquet(config.table("house_history"))
    return _run_streaming_job(
        HistoryUpsertJob(spark, args.output, history_df), updates_df, args
    )


@_register_command("stream-score", "output", "--landing", "--model", "--interval")
def _stream_score(spark: SparkSession, config: JobConfig, args: Namespace) -> JobResult:
    """Score streaming updates with a saved price model."""
    updates_df = _read_landing_stream(spark, args, "house_updates")
    return _run_streaming_job(
        ModelScoringJob(spark, args.output, args.model), updates_df, args
    )


@_register_command(
    "stream-ocr",
    "output",
    "--pattern",
    "--glyphs",
    "--engine",
    "--recogniser",
    "--interval",
)
def _stream_ocr(spark: SparkSession, config: JobConfig, args: Namespace) -> JobResult:
    """Run OCR on images as they arrive in the bucket."""
    image_files = FileSet.from_pattern(args.pattern)
    ensure_no_file_set_overlap(spark, args.output, config.bucket, image_files)
    job = BucketOcrStreamJob(
        spark, args.output, _recogniser(spark, config, args), config.bucket, image_files
    )
    return _run_streaming_job(job, job.arrivals(), args)


def _read_landing_stream(
    spark: SparkSession, args: Namespace, table_name: str
) -> DataFrame:
    ensure_no_path_overlap(spark, args.output, [args.landing])
    return read_parquet_stream(spark, args.landing, STREAM_COLUMNS[table_name])


def _run_streaming_job(
    job: StreamJob, stream_df: DataFrame, args: Namespace
) -> JobResult:
    job.start(stream_df, args.interval).awaitTermination()
    try:
        result_df = job.result()
    except NoPublishedVersionError:
        result_df = job.spark.range(0).select()
    return report_job_result(args.command, result_df, n_rows=result_df.count())


@_register_command("query", "name", "--output")
def _query(spark: SparkSession, config: JobConfig, args: Namespace) -> JobResult:
    """Run a predefined query on the typed tables. Use --output to save the result as a table."""
    if args.output:
        ensure_no_path_overlap(spark, args.output, [config.data_dir])
    query_df = get_all_queries()[args.name](spark, config.data_dir)
    result = write_table(query_df, args.output or make_scratch_path(spark, "result"))
    return report_job_result(args.name, result.rows, n_rows=result.n_rows)
