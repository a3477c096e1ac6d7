"""Command-line interface. Run ``python -m wardbook COMMAND --help`` for a command's usage."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from wardbook.functions.codes import PLAN_CODES
from wardbook.jobs import JOBS
from wardbook.plans.bucketing import MAX_ROWS_PER_ENCOUNTER, store_by_encounter
from wardbook.plans.bundle import verify_release
from wardbook.plans.coverages import merge_export_runs
from wardbook.plans.options import (
    END_OF_RECORDS,
    INPATIENT,
    REPORTABLE_CLASSES,
    STUDY_PRESETS,
    AbstractOptions,
    Cohort,
    InclusiveRange,
    require_one_of,
)
from wardbook.plans.publishing import DISCHARGE_CSV, LAYOUT_NAMES, publish_abstract
from wardbook.plans.releases import index_diagnoses, load_submission
from wardbook.plans.subsets import export_cohort
from wardbook.quality.near_matches import with_corrected_sites
from wardbook.quality.specification import RULE_NAMES, check_submission
from wardbook.session import build_session
from wardbook.sources.extracts import open_extracts, open_folders, write_table
from wardbook.sources.growing import BATCH_BYTES
from wardbook.sources.positional import EXPORTS, import_export
from wardbook.sources.salvage import salvage_export
from wardbook.streaming import following, intake, registers, utilization
from wardbook.streaming.feeds import read_feed, read_landed, start_landing

# Maps each stream name to its start function, input feeds and static tables.
STREAMS = {
    "encounter_intake": (
        intake.start_encounter_intake,
        ["encounters"],
        ["patients", "payers"],
    ),
    "monthly_discharges": (
        utilization.start_monthly_discharges,
        ["encounters"],
        ["patients"],
    ),
    "emergency_returns": (utilization.start_emergency_returns, ["encounters"], []),
    "principal_diagnosis": (
        registers.start_principal_diagnosis,
        ["claim_lines"],
        ["diagnosis_map"],
    ),
    "delivery_register": (
        registers.start_delivery_register,
        ["encounters", "procedure_lines"],
        [],
    ),
    "patient_language": (registers.start_patient_language, ["observations"], []),
}

# Parsers for job arguments, keyed by the type of the parameter's default value.
_ARGUMENT_PARSERS = {str: str, int: int, Fraction: Fraction, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wardbook").setLevel(logging.INFO)
    try:
        arguments.command(SparkSession.getActiveSession() or build_session(), arguments)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.error(str(error))


def _publish(spark: SparkSession, given: argparse.Namespace) -> None:
    """Build an abstract and write it in one of the state's layouts."""
    options = AbstractOptions(
        encounter_class=given.encounter_class,
        years=InclusiveRange.parse(given.years),
        cohort=_parse_cohort(given),
        first_coverage_only=given.first_coverage_only,
        stable_patient_numbers=given.stable_patient_numbers,
        translate_procedures=given.translate_procedures,
        complete=given.complete,
        country=given.country,
        plan_codes=given.plan_codes,
    )
    publish_kwargs = {
        "verbose": given.verbose,
        "yearly": given.yearly,
        "study": given.study,
    }
    tables = open_folders(spark, given.input)
    if given.mend_names is not None:
        tables = with_corrected_sites(tables, given.mend_names)
    publish_abstract(
        spark, tables, given.output, given.layout, options, **publish_kwargs
    )


def _export_subset(spark: SparkSession, given: argparse.Namespace) -> None:
    """Filter the extracts to the patients in a study or cohort and write them as a separate export."""
    cohort = STUDY_PRESETS[given.study].cohort if given.study else _parse_cohort(given)
    if cohort is None:
        raise ValueError("name a study or at least one criterion")
    export_cohort(spark, open_folders(spark, given.input), given.output, cohort)


def _bucket_by_encounter(spark: SparkSession, given: argparse.Namespace) -> None:
    """Write encounters and their line items as bucketed tables to avoid shuffling them when building abstracts."""
    store_by_encounter(
        spark,
        open_folders(spark, given.input),
        given.output,
        given.buckets,
        given.max_rows,
    )


def _verify_release(spark: SparkSession, given: argparse.Namespace) -> None:
    """Verify a release against its manifest and report missing, extra, truncated or modified files."""
    print(verification := verify_release(spark, given.release))
    if verification.faults:
        raise SystemExit(1)


def _run_job(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a job and write its result to OUTPUT/JOB.parquet."""
    job = JOBS[given.job]
    result = job(
        spark, open_folders(spark, given.input), **_parse_job_arguments(job, given)
    )
    write_table(result, f"{given.output}/{given.job}.parquet")


def _run_stream(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a streaming query that updates the table OUTPUT/NAME from new files in INPUT/<extract>."""
    start_query, feed_names, static_table_names = STREAMS[given.name]
    tables = open_extracts(spark, given.tables or given.input)
    output_path = f"{given.output}/{given.name}"

    def open_feed(name: str) -> DataFrame:
        input_path = f"{given.input}/{name}"
        landing_path = f"{output_path}/_landing/{name}"
        if given.format == "parquet":
            return read_feed(spark, input_path, name, given.files_per_batch)
        landing_query = start_landing(
            spark, input_path, name, landing_path, given.files_per_batch, given.interval
        )
        if not given.interval:
            landing_query.awaitTermination()
        return read_landed(spark, landing_path, name, given.files_per_batch)

    query = start_query(
        *map(open_feed, feed_names),
        *map(tables.table, static_table_names),
        output_path,
        given.interval,
    )
    if given.interval:
        spark.streams.awaitAnyTermination()
    else:
        query.awaitTermination()


def _import_export(spark: SparkSession, given: argparse.Namespace) -> None:
    """Import an export with positional columns into named tables."""
    print(
        import_export(
            spark, given.input, given.output, EXPORTS[given.export], given.plan_codes
        )
    )


def _salvage_export(spark: SparkSession, given: argparse.Namespace) -> None:
    """Import the recoverable records from a corrupt export and quarantine the rest."""
    print(
        salvage_export(
            spark,
            given.input,
            given.output,
            EXPORTS[given.export],
            given.plan_codes,
            given.recover,
        )
    )


def _import_export_incrementally(
    spark: SparkSession, given: argparse.Namespace
) -> None:
    """Incrementally load rows appended to an export's files into the tables in OUTPUT."""
    import_args = spark, given.input, given.output, EXPORTS[given.export]
    import_kwargs = {"batch_bytes": given.batch_bytes, "recover": given.recover}
    if given.interval:
        following.start_tailing(
            *import_args, given.interval, **import_kwargs
        ).awaitTermination()
    else:
        following.catch_up(*import_args, **import_kwargs)


def _merge_coverages(spark: SparkSession, given: argparse.Namespace) -> None:
    """Merge export runs of the coverage file into the table OUTPUT/current_coverages."""
    merge_export_runs(spark, given.input, f"{given.output}/current_coverages")


def _load_submission(spark: SparkSession, given: argparse.Namespace) -> None:
    """Load fixed-width submission files into a typed table."""
    load_submission(spark, given.input, given.output)


def _check_submission(spark: SparkSession, given: argparse.Namespace) -> None:
    """Validate fixed-width submission files and show the failed rules."""
    failed_rules = check_submission(spark.read.text(given.input), given.output).where(
        "failures > 0"
    )
    failed_rules.orderBy("failures", ascending=False).show(
        len(RULE_NAMES), truncate=False
    )


def _index_diagnoses(spark: SparkSession, given: argparse.Namespace) -> None:
    """Unpivot the diagnosis slots of a published discharge file into a long table."""
    index_diagnoses(spark, given.input, given.output)


def _parse_cohort(given: argparse.Namespace) -> Cohort | None:
    criteria = (given.gender, given.ages, given.place, given.mothers_only)
    return Cohort.parse(*criteria, as_of=given.ages_on) if any(criteria) else None


def _parse_job_arguments(job: Callable, given: argparse.Namespace) -> dict[str, object]:
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    parsers = {
        name: _ARGUMENT_PARSERS[type(value)]
        for name, value in defaults.items()
        if type(value) in _ARGUMENT_PARSERS
    }
    job_kwargs = {"output": given.output} if "output" in defaults else {}
    for name, _, raw_value in (setting.partition("=") for setting in given.set):
        require_one_of(name, parsers, f"parameter of {given.job}")
        job_kwargs[name] = parsers[name](raw_value)
    return job_kwargs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardbook", description="Hospital discharge abstracts on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, multi_input: bool = False
    ) -> argparse.ArgumentParser:
        command_parser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        command_parser.add_argument(
            "--input",
            required=True,
            nargs="+" if multi_input else None,
            metavar="FOLDER",
        )
        command_parser.add_argument("--output", required=True, metavar="FOLDER")
        return command_parser

    publish = add_command("publish", _publish, multi_input=True)
    run = add_command("run", _run_job, multi_input=True)
    export = add_command("import-export", _import_export)
    salvage = add_command("salvage-export", _salvage_export)
    stream = add_command("stream", _run_stream)
    follow = add_command("follow-export", _import_export_incrementally)
    for subparser in (export, salvage, follow):
        subparser.add_argument(
            "--export",
            choices=EXPORTS,
            default="standard",
            help="its files and their columns",
        )
    for subparser in (salvage, follow):
        subparser.add_argument(
            "--recover",
            action="store_true",
            help="load the records that an open quote swallows",
        )
    follow.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="how much of each file a batch takes in",
    )
    for subparser in (publish, export, salvage):
        subparser.add_argument(
            "--plan-codes",
            type=json.loads,
            default=PLAN_CODES,
            metavar="JSON",
            help="plan numbers by insurer name",
        )
    _add_publish_options(publish)
    for subparser in (publish, add_command("subset", _export_subset, multi_input=True)):
        _add_cohort_options(subparser)
    store = add_command("store-by-encounter", _bucket_by_encounter, multi_input=True)
    store.add_argument(
        "--buckets", type=int, help="default: the number of shuffle partitions"
    )
    store.add_argument(
        "--max-rows",
        type=int,
        default=MAX_ROWS_PER_ENCOUNTER,
        help="keep larger encounters apart",
    )
    verify = commands.add_parser(
        "verify-release",
        help=_verify_release.__doc__,
        description=_verify_release.__doc__,
    )
    verify.set_defaults(command=_verify_release)
    verify.add_argument("release", metavar="FOLDER")
    run.add_argument("job", choices=JOBS, metavar="JOB", help=", ".join(JOBS))
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--tables", metavar="FOLDER", help="the tables at rest (default: INPUT)"
    )
    stream.add_argument("--format", choices=("csv", "parquet"), default="csv")
    stream.add_argument("--files-per-batch", type=int)
    for subparser in (stream, follow):
        subparser.add_argument(
            "--interval",
            help="keep running, e.g. '5 minutes' (default: stop when caught up)",
        )
    add_command("merge-coverages", _merge_coverages, multi_input=True)
    add_command("index-diagnoses", _index_diagnoses)
    add_command("load-submission", _load_submission)
    add_command("check-submission", _check_submission)
    return parser


def _add_publish_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--layout", choices=LAYOUT_NAMES, default=DISCHARGE_CSV)
    add("--encounter-class", choices=REPORTABLE_CLASSES, default=INPATIENT)
    add("--years", metavar="FIRST-LAST", help="keep only these discharge years")
    add(
        "--yearly",
        action="store_true",
        help="also write one output per year of --years",
    )
    add(
        "--verbose",
        action="store_true",
        help="full titles in the discharge file; extra fields in the submission",
    )
    add(
        "--first-coverage-only",
        action="store_true",
        help="one row per encounter instead of one per coverage",
    )
    add(
        "--stable-patient-numbers",
        action="store_true",
        help="one patient number per SSN",
    )
    add(
        "--translate-procedures",
        action="store_true",
        help="report procedures under seven-character codes",
    )
    add(
        "--complete",
        action="store_true",
        help="also fill the fields that a plain abstract leaves empty",
    )
    add(
        "--mend-names",
        type=int,
        metavar="EDITS",
        help="take a misspelt hospital or city for its one sure match",
    )
    add("--country", default="US")


def _add_cohort_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--study",
        choices=STUDY_PRESETS,
        help="a preset that overrides the cohort, encounter class and layout",
    )
    add("--gender", choices=("F", "M"))
    add("--ages", metavar="FIRST-LAST")
    add(
        "--ages-on",
        type=date.fromisoformat,
        default=END_OF_RECORDS,
        metavar="YYYY-MM-DD",
    )
    add("--place", metavar="[CITY,]STATE")
    add("--mothers-only", action="store_true")
