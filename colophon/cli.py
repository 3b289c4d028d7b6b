"""Command-line interface for the batch jobs. Master, memory and cluster settings come from spark-submit."""

import argparse
import logging
import pickle
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colophon.errors import ColophonError
from colophon.functions.text import DOI_RESOLVER
from colophon.jobs import abstracts, classification, load, registry, training
from colophon.models.adapters import SuppliedModel
from colophon.models.linear import BASELINE_MODEL
from colophon.models.store import load_model
from colophon.models.training import fit_forest, fit_logistic
from colophon.operators.csv_records import CsvDialect
from colophon.schemas import parse_schema_json
from colophon.session import build_session
from colophon.sources.deliveries import SourceFormat
from colophon.sources.folders import read_index_dump
from colophon.sources.tables import WriteDisposition, drop_table, drop_expired_versions

Arguments = argparse.Namespace
_TRAINERS = {"logistic": fit_logistic, "forest": fit_forest}
_LOADERS = {
    "file": load.load_table_from_glob,
    "folder": load.load_table_from_folders,
    "load": load.load_table_from_uri,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Exit with a message and status 1 if it rejects its input or some of its files."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.run(
            SparkSession.getActiveSession()
            or build_session(f"colophon {args.command}"),
            args,
        )
    except (ColophonError, FileNotFoundError) as error:
        sys.exit(f"colophon: {error}")


def _normalize(spark: SparkSession, args: Arguments) -> None:
    """Export a registry snapshot as normalised gzip JSON Lines."""
    registry.normalize_snapshot(
        spark, args.snapshots, args.output, *args.snapshot, strict=args.strict
    )


def _refresh_works(spark: SparkSession, args: Arguments) -> None:
    """Replace the works table with a registry snapshot."""
    registry.refresh_works_table(
        spark, args.snapshots, args.table, *args.snapshot, args.schema, args.strict
    )


def _classify(spark: SparkSession, args: Arguments) -> None:
    """Classify the index dump's journal articles and write gzip JSON Lines, mirroring the input folders."""
    args.job(
        spark,
        args.dump,
        args.output,
        _resolve_model(spark, args),
        _build_classify_options(args),
    )


def _reclassify(spark: SparkSession, args: Arguments) -> None:
    """Reclassify only the folders within a date range."""
    model = _resolve_model(spark, args)
    options = _build_classify_options(args)
    classification.reclassify_folders(
        spark, args.dump, args.output, model, args.first, args.last, options
    )


def _refresh_document_types(spark: SparkSession, args: Arguments) -> None:
    """Replace the classification table with a label for every eligible line of the index dump."""
    model = _resolve_model(spark, args)
    options = _build_classify_options(args)
    classification.refresh_document_types_table(
        spark, args.dump, model, args.table, args.schema, options
    )


def _refresh_abstracts(spark: SparkSession, args: Arguments) -> None:
    """Replace a table with the plain-text abstracts of the index dump's works."""
    abstracts.refresh_abstracts_table(spark, args.dump, args.table)


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train a classifier on a Parquet table of curated labels, save it and print its accuracy."""
    lines = read_index_dump(
        spark, args.dump, reduce_lines=training.prepare_training_inputs
    )
    labels = spark.read.parquet(args.labels)
    predictions = training.train_classifier(
        lines, labels, args.model_folder, args.last_training_year, _TRAINERS[args.kind]
    )
    accuracy_by_split = (
        predictions.filter("verdict IS NOT NULL")
        .groupBy("split")
        .agg(F.expr("avg(int(is_research = verdict))"))
    )
    for split, accuracy in sorted(accuracy_by_split.collect()):
        print(f"Accuracy on {split} works: {accuracy:.3f}")


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load files into a table using a declared schema."""
    dialect = CsvDialect(
        args.delimiter, args.quote, args.allow_quoted_newlines, args.skip_leading_rows
    )
    options = load.LoadOptions(
        args.format,
        args.disposition,
        args.description,
        args.ignore_unknown_values,
        dialect,
        args.manifest_table,
    )
    result = _LOADERS[args.fault_fails](
        spark, args.files, args.table, args.schema, options
    )
    print(f"Loaded {result.output_rows} rows into {result.table}")
    if result.failed_file_count:
        sys.exit(
            f"colophon: {result.failed_file_count} of {result.input_files} files failed"
        )


def _drop(spark: SparkSession, args: Arguments) -> None:
    """Drop a table and its data, if it exists."""
    drop_table(spark, args.table)


def _purge_old_versions(spark: SparkSession, args: Arguments) -> None:
    """Drop the expired versions of a table."""
    dropped_count = drop_expired_versions(
        spark, args.table, timedelta(hours=args.keep_hours)
    )
    print(f"Released {dropped_count} earlier versions of {args.table}")


def _resolve_model(spark: SparkSession, args: Arguments) -> SuppliedModel:
    if args.pickled_estimator:
        return pickle.loads(args.pickled_estimator.read_bytes())
    return load_model(spark, args.model) if args.model else BASELINE_MODEL


def _build_classify_options(args: Arguments) -> classification.ClassifyOptions:
    return classification.ClassifyOptions(args.resolver, args.strict, args.model_name)


def _parse_year_month(text: str) -> tuple[int, int]:
    first_day = datetime.strptime(text, "%Y/%m")
    return first_day.year, first_day.month


def _read_schema_file(path: str) -> StructType:
    try:
        return parse_schema_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("colophon", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, Arguments], None], *positional: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    normalize = add_command("normalize", _normalize, "snapshots", "output")
    refresh_works = add_command("refresh-works", _refresh_works, "snapshots", "table")
    classify = add_command("classify", _classify, "dump", "output")
    reclassify = add_command("reclassify", _reclassify, "dump", "output")
    refresh_document_types = add_command(
        "refresh-document-types", _refresh_document_types, "dump", "table"
    )
    train = add_command("train", _train, "dump", "labels", "model_folder")
    _add_load_options(add_command("load", _load, "files", "table"))
    add_command("refresh-abstracts", _refresh_abstracts, "dump", "table")
    add_command("drop", _drop, "table")
    release = add_command("release", _purge_old_versions, "table")

    _add_classify_modes(classify)
    release.add_argument(
        "--keep-hours",
        type=float,
        default=0,
        help="keep what was replaced more recently than this",
    )
    reclassify.add_argument("first", type=date.fromisoformat)
    reclassify.add_argument("last", type=date.fromisoformat)
    train.add_argument("--kind", choices=list(_TRAINERS), default="logistic")
    train.add_argument(
        "--last-training-year",
        type=int,
        required=True,
        help="later works are held out for testing",
    )
    for job_parser in (normalize, refresh_works):
        job_parser.add_argument(
            "--snapshot",
            type=_parse_year_month,
            default=(None, None),
            help="YYYY/MM; default: the latest",
        )
    for job_parser in (refresh_works, refresh_document_types):
        job_parser.add_argument(
            "--schema",
            type=_read_schema_file,
            help="a schema file to use in place of the built-in columns",
        )
    for job_parser in (classify, reclassify, refresh_document_types):
        _add_model_options(job_parser)
    for job_parser in (
        normalize,
        refresh_works,
        classify,
        reclassify,
        refresh_document_types,
    ):
        job_parser.add_argument(
            "--strict",
            action="store_true",
            help="fail on bad input instead of quarantining it",
        )
    return parser


def _add_classify_modes(parser: argparse.ArgumentParser) -> None:
    mode_group = parser.add_mutually_exclusive_group()
    for flag, job, help_text in (
        (
            "--resumable",
            classification.resume_classification,
            "record finished folders, and skip recorded ones",
        ),
        (
            "--per-file",
            classification.classify_files,
            "write one label file for each input file",
        ),
    ):
        mode_group.add_argument(
            flag, dest="job", action="store_const", const=job, help=help_text
        )
    parser.set_defaults(job=classification.classify_snapshot)


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    model_group = parser.add_mutually_exclusive_group(required=True)
    model_group.add_argument("--model", help="the folder of a stored model")
    model_group.add_argument(
        "--pickled-estimator",
        type=Path,
        help="a pickled object with predict_proba; loading it runs its code",
    )
    model_group.add_argument(
        "--baseline", action="store_true", help="use the hand-set baseline model"
    )
    parser.add_argument(
        "--model-name", help="a name to record on every line of folder output"
    )
    parser.add_argument(
        "--resolver", default=DOI_RESOLVER, help="the address to strip from DOIs"
    )


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--schema", type=_read_schema_file, required=True, help="the schema file"
    )
    parser.add_argument("--format", choices=list(map(str, SourceFormat)), required=True)
    parser.add_argument(
        "--disposition",
        choices=list(map(str, WriteDisposition)),
        default=WriteDisposition.WRITE_EMPTY,
    )
    parser.add_argument("--description", default="")
    parser.add_argument(
        "--ignore-unknown-values",
        action="store_true",
        help="drop undeclared fields and extra cells",
    )
    parser.add_argument(
        "--fault-fails",
        choices=list(_LOADERS),
        default="file",
        help="what a faulty record keeps out",
    )
    parser.add_argument(
        "--manifest-table",
        help="a table to replace with the outcome of every matching file",
    )
    csv_group = parser.add_argument_group("CSV options")
    csv_group.add_argument("--delimiter", default=",")
    csv_group.add_argument("--quote", default='"')
    csv_group.add_argument("--allow-quoted-newlines", action="store_true")
    csv_group.add_argument("--skip-leading-rows", type=int, default=0)
