"""Command line: the scheduled jobs, the streams and the named queries, with paths as arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from meterloom.jobs import analytics, archive, prediction, refresh, training
from meterloom.jobs.ingest import load_lines
from meterloom.models.store import MissingModelError, ModelStore
from meterloom.operators.sampling import SAMPLE_SIZE
from meterloom.plans.catalog import QUERIES, stores_output
from meterloom.session import build_session
from meterloom.sources.snapshots import find_unreferenced_paths
from meterloom.sources.tables import read_files, replace_table
from meterloom.streaming import (
    ingest,
    latest,
    model_error,
    refit,
    reports,
    retraining,
    scoring,
    status,
    windows,
)
from meterloom.streaming.batches import await_all, read_file_stream

_STREAMING_JOBS = {
    "ingest": ingest,
    "reports": reports,
    "windows": windows,
    "latest": latest,
    "status": status,
    "refit": refit,
    "scoring": scoring,
    "model-error": model_error,
    "retraining": retraining,
}
_MODEL_STREAMING_JOBS = ("scoring", "model-error", "retraining")

_EXPORT_SOURCE_HELP = "export files, or a line archive whose path ends in .parquet"
_SPARK_ML_DIR_HELP = "folder with Spark ML's lr_model, rf_model and gbt_model"
_SAVED_MODELS_HELP = f"model store, or {_SPARK_ML_DIR_HELP}"


def _run_analytics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the three standing reports from export text."""
    analytics.run(spark, args.source, args.output, args.publish)


def _run_train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit and save the three voltage models on export text."""
    return training.run(spark, args.source, args.output, as_spark_ml=args.spark_ml)


def _run_predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the saved models' predictions for a sample of export text."""
    prediction.run(
        spark,
        args.source,
        args.models,
        args.output,
        size=args.size,
        matched_on_voltage=args.match_on_voltage,
    )


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run or resume one cycle of analytics, training and scoring."""
    run_cycle = refresh.run_on_files if args.from_files else refresh.run
    return run_cycle(spark, args.source, args.output, args.cycle, args.retry_delay)


def _run_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the new export files of a folder to a line archive."""
    archive.run(spark, args.source, args.archive)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the new lines of a line archive into a typed table and a quarantine."""
    lines = archive.read(spark, args.archive)
    announcements = read_files(spark, "export_files", args.announcements)
    return (
        load_lines(lines, announcements, args.output)
        .groupBy("outcome", "reject_reason")
        .count()
    )


def _list_unused_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """List what earlier runs left in a stored table and may be removed."""
    for path in find_unreferenced_paths(spark, args.table):
        print(path)


def _import_models(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add three models that Spark ML saved to a model store."""
    models = prediction.load_models(spark, args.source)
    ModelStore(spark, args.models).save(
        models, dict.fromkeys(models, {"importedFrom": args.source})
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job over a folder in which Parquet files arrive."""
    job = _STREAMING_JOBS[args.name]
    if job is retraining:
        await_all(
            *job.start(
                spark,
                args.source,
                args.output,
                args.every,
                first_models=ModelStore(spark, args.models),
            )
        )
    else:
        options = (
            {"models": prediction.load_models(spark, args.models)}
            if args.name in _MODEL_STREAMING_JOBS
            else {}
        )
        stream_df = read_file_stream(
            spark, args.source, "export_lines" if job is ingest else "meter_readings"
        )
        job.start(stream_df, args.output, args.every, **options).awaitTermination()
    return job.read(spark, args.output)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a data folder."""
    options = {"output_dir": args.output} if stores_output(args.name) else {}
    result = QUERIES[args.name](spark, args.data, **options)
    return (
        replace_table(result, f"{args.output}/results", args.name)
        if args.output
        else result
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, **path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option, help_text in path_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    subparser = add_command(
        "analytics",
        _run_analytics,
        source=_EXPORT_SOURCE_HELP,
        output="folder for the reports",
    )
    subparser.add_argument(
        "--publish", help="folder for the single CSV files (default: OUTPUT/published)"
    )

    subparser = add_command(
        "train",
        _run_train,
        source=_EXPORT_SOURCE_HELP,
        output="folder for the models and the metric report",
    )
    subparser.add_argument(
        "--spark-ml",
        action="store_true",
        help="save in Spark ML's format instead of a model store",
    )

    subparser = add_command(
        "predict",
        _run_predict,
        source=_EXPORT_SOURCE_HELP,
        models=_SAVED_MODELS_HELP,
        output="folder for the CSV",
    )
    subparser.add_argument(
        "--size", type=int, default=SAMPLE_SIZE, help="expected number of sampled lines"
    )
    subparser.add_argument(
        "--match-on-voltage",
        action="store_true",
        help="combine predictions of equal voltages",
    )

    subparser = add_command(
        "refresh",
        _run_refresh,
        source="table of delivered readings",
        output="folder for all outputs",
    )
    subparser.add_argument(
        "--from-files",
        action="store_true",
        help="the source is export files; save Spark ML folders",
    )
    subparser.add_argument(
        "--cycle", help="name of the cycle to run or resume (default: the one due now)"
    )
    subparser.add_argument(
        "--retry-delay",
        type=float,
        default=refresh.RETRY_DELAY_SECONDS,
        help="in seconds",
    )

    add_command(
        "archive",
        _run_archive,
        source="folder in which export files land",
        archive="line archive",
    )
    add_command(
        "ingest",
        _run_ingest,
        archive="line archive",
        announcements="table of announced files",
        output="folder",
    )
    add_command(
        "unused",
        _list_unused_files,
        table="folder that holds a table's commits/ and data/",
    )
    add_command(
        "import-models", _import_models, source=_SPARK_ML_DIR_HELP, models="model store"
    )

    subparser = add_command(
        "stream",
        _run_stream,
        source="folder of arriving files",
        output="folder for results and checkpoints",
    )
    subparser.add_argument("name", choices=_STREAMING_JOBS)
    subparser.add_argument(
        "--every",
        help="time between batches, like '1 minute' (default: catch up, then stop)",
    )
    subparser.add_argument(
        "--models", help=f"model store, for {', '.join(_MODEL_STREAMING_JOBS)}"
    )

    subparser = add_command(
        "query", _run_query, data="folder that holds the input tables"
    )
    subparser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command 'list'"
    )
    subparser.add_argument(
        "--output",
        help="folder for what the query stores, and for its result as a table",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return
    if (
        args.command == "stream"
        and args.name in _MODEL_STREAMING_JOBS
        and not args.models
    ):
        parser.error(f"the stream {args.name} needs --models")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("meterloom").setLevel(logging.INFO)
    try:
        result = args.action(
            SparkSession.getActiveSession()
            or build_session(f"meterloom {args.command}"),
            args,
        )
    except (MissingModelError, analytics.PublishDirConflictError) as error:
        parser.exit(1, f"{error}\n")
    if result is not None:
        result.show()
