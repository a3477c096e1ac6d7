"""Publish abstracts: the discharge file, its yearly split, study presets and the submission.

Each layout is written to its own subfolder of the output folder, and a run overwrites only that subfolder.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.layouts import DISCHARGE, SUBMISSION, VERBOSE_SUBMISSION, Layout
from wardbook.plans.abstracts import build_discharge_rows, build_submission_rows
from wardbook.plans.diagnoses import ABSTRACT_KEY
from wardbook.plans.options import (
    EMERGENCY,
    INPATIENT,
    STUDY_PRESETS,
    AbstractOptions,
    InclusiveRange,
    require_one_of,
)
from wardbook.plans.releases import read_discharge_file
from wardbook.sources.delimited import write_csv, write_csv_by_year
from wardbook.sources.extracts import Source
from wardbook.sources.fixed_width import fixed_width_record, write_lines
from wardbook.sources.scratch import materialize, resolve_output_folder

log = logging.getLogger(__name__)

DISCHARGE_CSV = "discharge"
SUBMISSION_CSV = "submission"
SUBMISSION_FIXED_WIDTH = "submission_fixed_width"
LAYOUT_NAMES = (DISCHARGE_CSV, SUBMISSION_CSV, SUBMISSION_FIXED_WIDTH)


@dataclass(frozen=True)
class PublishResult:
    """Result of a publish run: ``row_count`` records in ``layout``, built from ``rows`` and written to ``path``."""

    path: str
    layout: Layout
    rows: DataFrame
    row_count: int
    fixed_width: bool = False

    @property
    def unfilled(self) -> list[str]:
        """The fields that are declared in the layout but not populated."""
        return self.layout.unfilled(self.rows)

    def records(self) -> DataFrame:
        """Return each row serialized as a string, with the encounter and coverage keys that the files omit.

        ``record`` is the fixed-width line or, for CSV layouts, the values joined with ``|``. ``undrawn`` is the
        same record with the randomly sampled fields blanked, for comparing releases.
        """

        def serialize_record(blank_draws: bool) -> Column:
            if self.fixed_width:
                return fixed_width_record(self.rows, self.layout, blank_draws)
            return F.concat_ws(
                "|", self.layout.texts(self.rows, blank_draws=blank_draws)
            )

        return self.rows.select(
            *ABSTRACT_KEY,
            serialize_record(False).alias("record"),
            serialize_record(True).alias("undrawn"),
        )


def publish_abstract(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    layout: str = DISCHARGE_CSV,
    options: AbstractOptions | None = None,
    *,
    verbose: bool = False,
    yearly: bool = False,
    study: str | None = None,
) -> PublishResult:
    """Build the abstract from the extracts in ``source`` and write it to ``output/<layout>``.

    Args:
        output: The output folder; defaults to a new one under ``spark.checkpoint.dir``.
        layout: One of ``LAYOUT_NAMES``.
        options: The encounter class, years and patients to include; defaults to all inpatient stays.
        verbose: Use descriptive headers in the discharge file, or add the five verification fields to the
            submission CSV. Ignored for fixed-width records, which have no room for them.
        yearly: Also write the discharge file split by year, to ``output/discharge_by_year``.
        study: The name of a preset that overrides the cohort, encounter class and layout.
    """
    options = options or AbstractOptions()
    if study is not None:
        require_one_of(study, STUDY_PRESETS, "study")
        preset = STUDY_PRESETS[study]
        layout = preset.layout
        options = replace(
            options, cohort=preset.cohort, encounter_class=preset.encounter_class
        )
    require_one_of(layout, LAYOUT_NAMES, "layout")
    if yearly and (options.years is None or layout != DISCHARGE_CSV):
        raise ValueError(
            "a yearly split needs a range of years and the discharge layout"
        )

    record_layout, rows = _build_abstract(spark, source, layout, options, verbose)
    path = f"{resolve_output_folder(spark, output)}/{layout}"
    result = PublishResult(
        path,
        record_layout,
        rows,
        rows.count(),
        fixed_width=layout == SUBMISSION_FIXED_WIDTH,
    )
    _write(
        result,
        descriptive=verbose or layout != DISCHARGE_CSV,
        years=options.years if yearly else None,
    )
    log.info("wrote %d records to %s", result.row_count, result.path)
    log.info("fields that nothing fills: %s", ", ".join(result.unfilled) or "none")
    return result


def discharge_abstract(
    spark: SparkSession, source: Source, options: AbstractOptions | None = None
) -> DataFrame:
    """Return the encounter and coverage keys and the 213 typed discharge fields, without publishing them."""
    return DISCHARGE.project(
        build_discharge_rows(spark, source, options or AbstractOptions()), ABSTRACT_KEY
    )


def discharge_abstract_csv(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the 213-field discharge file of all inpatient stays as CSV, and return its records."""
    return publish_abstract(spark, source, output).records()


def discharge_abstract_verbose(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the discharge file with descriptive headers, and read it back as a typed DataFrame."""
    return read_discharge_file(
        spark, publish_abstract(spark, source, output, verbose=True).path, verbose=True
    )


def discharge_abstract_first_coverage(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    encounter_class: str = INPATIENT,
) -> DataFrame:
    """Publish the discharge file with one row per encounter, and return its records.

    A stay billed under several coverages keeps the lowest coverage ID and gets a single record number.
    """
    options = AbstractOptions(encounter_class, first_coverage_only=True)
    return publish_abstract(spark, source, output, options=options).records()


def discharge_abstract_yearly(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    years: str = "2019-2024",
) -> DataFrame:
    """Publish combined and per-year discharge files for the years ``first-last``, and return the records.

    Records are numbered across the whole range. A year without discharges produces a header-only file.
    """
    options = AbstractOptions(years=InclusiveRange.parse(years))
    return publish_abstract(
        spark, source, output, options=options, yearly=True
    ).records()


def study_abstract_csv(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    study: str = "contraception",
) -> DataFrame:
    """Publish the abstract of a named study, and return its records.

    The contraception study covers the emergency encounters of mothers aged 15 to 50 in California.
    """
    return publish_abstract(spark, source, output, study=study).records()


def inpatient_submission_csv(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    encounter_class: str = INPATIENT,
) -> DataFrame:
    """Publish the 154-field submission as CSV, and return its records."""
    return publish_abstract(
        spark, source, output, SUBMISSION_CSV, AbstractOptions(encounter_class)
    ).records()


def inpatient_submission_verbose(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    encounter_class: str = EMERGENCY,
) -> DataFrame:
    """Publish the submission with the facility name and the untruncated lists, and return its records."""
    options = AbstractOptions(encounter_class)
    return publish_abstract(
        spark, source, output, SUBMISSION_CSV, options, verbose=True
    ).records()


def inpatient_submission_fixed_width(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    encounter_class: str = INPATIENT,
) -> DataFrame:
    """Publish the submission as 1431-character fixed-width lines, and return its records."""
    return publish_abstract(
        spark, source, output, SUBMISSION_FIXED_WIDTH, AbstractOptions(encounter_class)
    ).records()


def _build_abstract(
    spark: SparkSession,
    source: Source,
    layout: str,
    options: AbstractOptions,
    verbose: bool,
) -> tuple[Layout, DataFrame]:
    # Materialize so the joins run once for all outputs. Record numbering already materializes the discharge rows.
    if layout == DISCHARGE_CSV:
        return DISCHARGE, build_discharge_rows(spark, source, options)
    include_lists = verbose and layout == SUBMISSION_CSV
    record_layout = VERBOSE_SUBMISSION if include_lists else SUBMISSION
    rows = build_submission_rows(spark, source, options, include_lists)
    required_columns = {
        *ABSTRACT_KEY,
        *(field.source_column for field in record_layout),
    }
    return record_layout, materialize(
        rows.select([name for name in rows.columns if name in required_columns])
    )


def _write(
    result: PublishResult, descriptive: bool, years: InclusiveRange | None
) -> None:
    layout, rows = result.layout, result.rows
    if result.fixed_width:
        write_lines(
            rows.select(fixed_width_record(rows, layout).alias("value")), result.path
        )
        return
    header = layout.header(descriptive)
    output_df = layout.project(rows).toDF(*header.values())
    write_csv(output_df, result.path)
    if years is not None:
        write_csv_by_year(
            output_df, F.col(header["dsch_yr"]), years, f"{result.path}_by_year"
        )
