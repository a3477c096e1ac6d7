"""Publish all outputs as one release bundle, with a manifest that recipients can use to verify it.

All parts are built from the same materialized rows, so their numbers and random draws are consistent. Control
totals are observed while each part is written. The manifest is written last, which makes the release current.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.literals import string_map
from wardbook.layouts import (
    DIAGNOSIS_FIELDS,
    DISCHARGE,
    PROCEDURE_CODE_FIELDS,
    SUBMISSION,
    Layout,
)
from wardbook.operators.sizing import create_small_dataframe
from wardbook.plans.abstracts import build_discharge_rows
from wardbook.plans.encounters import ENCOUNTER_KEY
from wardbook.plans.facilities import ORGANIZATION_KEY
from wardbook.plans.options import INPATIENT, AbstractOptions, InclusiveRange
from wardbook.plans.workbook import summarize_demographics, fill_rates
from wardbook.session import run_concurrently
from wardbook.sources import files
from wardbook.sources.checksums import find_file_mismatches, compute_file_checksums
from wardbook.sources.delimited import READ_OPTIONS, WRITE_OPTIONS
from wardbook.sources.editions import (
    MANIFEST_FILENAME,
    create_edition,
    complete_edition,
    get_latest_edition,
)
from wardbook.sources.extracts import Source
from wardbook.sources.fixed_width import fixed_width_record, split_records
from wardbook.sources.scratch import materialize_with_metrics, resolve_output_folder

log = logging.getLogger(__name__)

# Keeps each file small enough to transfer, and for a single task to read or checksum.
RECORDS_PER_FILE = 100_000

CONTROL_TOTALS = ("record_count", "charge_total", "diagnosis_total", "procedure_total")

_YEARLY_FOLDER = "abstract_by_year"
_DISCHARGE_CSV = "discharge CSV"
_SUBMISSION_CSV = "submission CSV"
_FIXED_WIDTH = "fixed width"
_SHEET = "sheet"
_CSV_LAYOUTS = {_DISCHARGE_CSV: DISCHARGE, _SUBMISSION_CSV: SUBMISSION}
_FILE_OPTIONS = {"maxRecordsPerFile": RECORDS_PER_FILE, "lineSep": "\n"}


@dataclass(frozen=True)
class Verification:
    """Result of verifying the release in ``folder``: its manifest's ``parts``, and ``faults`` by file or part path.

    A file fault is ``missing``, ``extra``, ``cut`` (truncated) or ``altered``. A part whose files are intact but
    whose control totals don't match has the fault ``other totals``.
    """

    folder: str
    parts: Mapping[str, dict]
    faults: Mapping[str, str]

    def is_sound(self, part: str) -> bool:
        """Return whether a part's file list, checksums and control totals all match the manifest."""
        return not any(
            f"{path}/".startswith(f"{self.parts[part]['folder']}/")
            for path in self.faults
        )

    def __str__(self) -> str:
        fault_lines = "".join(
            f"\n{fault}: {path}" for path, fault in sorted(self.faults.items())
        )
        return f"{self.folder} is {'damaged' if self.faults else 'sound'}{fault_lines}"


def publish_release(
    spark: SparkSession,
    source: Source,
    releases: str,
    years: InclusiveRange,
    options: AbstractOptions | None = None,
) -> str:
    """Write a new release under the ``releases`` folder, and return its path.

    It contains the discharge file, in full and for each of ``years``, the submission as CSV and fixed width, and
    the workbook's fill rates and demographics. The manifest records the control totals of each part, and the size
    and SHA-256 of each file. Earlier releases are left unchanged.
    """
    extra_columns = [ORGANIZATION_KEY, *(field.source_column for field in SUBMISSION)]
    rows = build_discharge_rows(
        spark, source, options or AbstractOptions(), keep=extra_columns
    )
    folder = create_edition(spark, releases)
    writers = [
        partial(_write_records, rows, "abstract", _DISCHARGE_CSV),
        partial(_write_years, rows, years),
        partial(_write_records, rows, "submission", _SUBMISSION_CSV),
        partial(_write_fixed_width, rows, "fixed_width"),
        partial(
            _write_sheet,
            fill_rates(rows, DISCHARGE).orderBy("field_position"),
            "fill_rates",
        ),
        partial(
            _write_sheet,
            summarize_demographics(rows.dropDuplicates([ENCOUNTER_KEY])),
            "demographics",
        ),
    ]
    parts = reduce(
        dict.__or__, run_concurrently(spark, lambda write: write(folder), writers)
    )
    complete_edition(
        spark, folder, {"parts": parts, "files": compute_file_checksums(spark, folder)}
    )
    return folder


def verify_release(spark: SparkSession, release: str) -> Verification:
    """Verify a release, or the latest one in a folder of releases, using only its manifest."""
    folder, manifest = get_latest_edition(spark, release)
    file_check = Verification(
        folder,
        manifest["parts"],
        find_file_mismatches(spark, folder, manifest["files"], [MANIFEST_FILENAME]),
    )
    intact_parts = {
        name: part
        for name, part in file_check.parts.items()
        if file_check.is_sound(name)
    }

    def read_totals(form: str) -> dict[str, dict]:
        folders = {
            name: f"{folder}/{part['folder']}"
            for name, part in intact_parts.items()
            if part["form"] == form
        }
        return _read_back_totals(spark, folders, form)

    actual_totals = reduce(
        dict.__or__,
        run_concurrently(
            spark, read_totals, {part["form"] for part in intact_parts.values()}
        ),
        {},
    )
    totals_mismatches = {
        part["folder"]: "other totals"
        for name, part in intact_parts.items()
        if actual_totals[name] != part["totals"]
    }
    return Verification(
        folder, file_check.parts, {**file_check.faults, **totals_mismatches}
    )


def release_bundle(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    years: str = "2014-2024",
    encounter_class: str = INPATIENT,
) -> DataFrame:
    """Publish a release to ``output/releases``, verify it, and return each part's control totals."""
    releases = f"{resolve_output_folder(spark, output)}/releases"
    options = AbstractOptions(encounter_class)
    verification = verify_release(
        spark,
        publish_release(spark, source, releases, InclusiveRange.parse(years), options),
    )
    log.info("%s", verification)
    summary_rows = (
        (name, *map(part["totals"].get, CONTROL_TOTALS), verification.is_sound(name))
        for name, part in verification.parts.items()
    )
    return create_small_dataframe(
        spark,
        summary_rows,
        f"part_name string, {' bigint, '.join(CONTROL_TOTALS)} bigint, verified boolean",
    )


def _with_amounts(records: DataFrame) -> DataFrame:
    """Add each record's contribution to the ``CONTROL_TOTALS``."""

    def count_non_blank(columns: Sequence[str]) -> Column:
        return F.expr(
            " + ".join(f"if(trim({column}) != '', 1, 0)" for column in columns)
        )

    diagnosis_count = count_non_blank([column for column, _ in DIAGNOSIS_FIELDS])
    procedure_count = count_non_blank(PROCEDURE_CODE_FIELDS)
    return records.withColumns(
        dict(
            zip(
                CONTROL_TOTALS,
                (
                    F.lit(1),
                    F.col("charge").try_cast("bigint"),
                    diagnosis_count,
                    procedure_count,
                ),
            )
        )
    )


def _aggregate_totals_json(
    total_names: Sequence[str] = CONTROL_TOTALS, where: str = "true"
) -> Column:
    sum_exprs = (
        f"coalesce(sum(if({where}, {name}, 0)), 0) AS {name}" for name in total_names
    )
    return F.expr(f"to_json(struct({', '.join(sum_exprs)}))").alias("totals")


def _apply_header(records: DataFrame, layout: Layout) -> DataFrame:
    return records.drop(*CONTROL_TOTALS).toDF(
        *layout.header(descriptive=layout is not DISCHARGE).values()
    )


def _build_manifest_entry(
    folder: str, form: str, observation: Observation, name: str = "totals"
) -> dict:
    return {"folder": folder, "form": form, "totals": json.loads(observation.get[name])}


def _write_records(
    rows: DataFrame, name: str, form: str, folder: str
) -> dict[str, dict]:
    layout = _CSV_LAYOUTS[form]
    observation = Observation()
    records = _with_amounts(layout.project(rows)).observe(
        observation, _aggregate_totals_json()
    )
    _apply_header(records, layout).write.options(**WRITE_OPTIONS, **_FILE_OPTIONS).csv(
        f"{folder}/{name}"
    )
    return {name: _build_manifest_entry(name, form, observation)}


def _write_years(
    rows: DataFrame, years: InclusiveRange, folder: str
) -> dict[str, dict]:
    observation = Observation()
    yearly_totals = (
        _aggregate_totals_json(where=f"dsch_yr = {year}").alias(str(year))
        for year in years
    )
    records = _with_amounts(
        DISCHARGE.project(rows.where(F.col("dsch_yr").between(years.first, years.last)))
    )
    output_records = _apply_header(
        records.observe(observation, *yearly_totals), DISCHARGE
    )
    writer = output_records.withColumn("year", F.col("dsch_yr")).write.partitionBy(
        "year"
    )
    writer.options(**WRITE_OPTIONS, **_FILE_OPTIONS).csv(f"{folder}/{_YEARLY_FOLDER}")
    parts = {
        f"abstract_{year}": _build_manifest_entry(
            f"{_YEARLY_FOLDER}/year={year}", _DISCHARGE_CSV, observation, str(year)
        )
        for year in years
    }
    for part in parts.values():
        if not part["totals"]["record_count"]:
            files.write_text(
                rows.sparkSession,
                f"{folder}/{part['folder']}/empty.csv",
                ",".join(output_records.columns) + "\n",
            )
    return parts


def _write_fixed_width(rows: DataFrame, name: str, folder: str) -> dict[str, dict]:
    observation = Observation()
    lines = rows.select(fixed_width_record(rows, SUBMISSION).alias("value"))
    amounts = _with_amounts(split_records(lines, SUBMISSION)).select(
        "value", *CONTROL_TOTALS
    )
    amounts.observe(observation, _aggregate_totals_json()).select(
        "value"
    ).write.options(**_FILE_OPTIONS).text(f"{folder}/{name}")
    return {name: _build_manifest_entry(name, _FIXED_WIDTH, observation)}


def _write_sheet(sheet: DataFrame, name: str, folder: str) -> dict[str, dict]:
    sheet, totals = materialize_with_metrics(sheet, record_count=F.count("*"))
    sheet.write.options(**WRITE_OPTIONS, **_FILE_OPTIONS).csv(
        f"{folder}/workbook/{name}"
    )
    return {name: {"folder": f"workbook/{name}", "form": _SHEET, "totals": totals}}


def _read_back_totals(
    spark: SparkSession, folders: Mapping[str, str], form: str
) -> dict[str, dict]:
    """Recompute control totals from the files of the given parts, which share one format."""
    paths = list(folders.values())
    total_names = CONTROL_TOTALS[:1] if form == _SHEET else CONTROL_TOTALS
    part_by_folder = string_map(
        {path.rpartition("/")[2]: name for name, path in folders.items()}
    )
    part = part_by_folder[F.element_at(F.split("_metadata.file_path", "/"), -2)].alias(
        "part"
    )
    reader = spark.read.options(**READ_OPTIONS).options(
        multiLine=True, lineSep="\n", enforceSchema=True
    )
    if form == _SHEET:
        amounts = reader.csv(paths, "first string", mode="PERMISSIVE").select(
            part, F.lit(1).alias(total_names[0])
        )
    elif form == _FIXED_WIDTH:
        amounts = _with_amounts(
            split_records(spark.read.text(paths).select("value", part), SUBMISSION)
        )
    else:
        schema = ", ".join(f"{field.name} string" for field in _CSV_LAYOUTS[form])
        amounts = _with_amounts(reader.csv(paths, schema).select("*", part))
    totals_by_part = dict(
        amounts.groupBy("part").agg(_aggregate_totals_json(total_names)).collect()
    )
    return {
        name: (
            json.loads(totals_by_part[name])
            if name in totals_by_part
            else dict.fromkeys(total_names, 0)
        )
        for name in folders
    }
