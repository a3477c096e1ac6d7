"""Generate a synthetic discharge file that matches the distribution of the real one without copying its rows.

This gives no formal privacy guarantee. The stored model holds joint counts of up to four fields, including small counts.
"""

from __future__ import annotations

import logging
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.models.network import sample_rows, fit_network
from wardbook.operators.sizing import create_small_dataframe
from wardbook.plans.abstracts import (
    select_abstract_visits,
    build_diagnosis_rows,
    select_patients,
)
from wardbook.plans.encounters import with_dates_and_charges
from wardbook.plans.facilities import with_facility
from wardbook.plans.options import AbstractOptions
from wardbook.plans.patients import with_ages, with_county_code
from wardbook.plans.payers import join_payers
from wardbook.plans.procedures import with_delivery_group
from wardbook.plans.selection import prefilter_tables
from wardbook.plans.workbook import UNKNOWN
from wardbook.sources.delimited import write_csv
from wardbook.sources.extracts import Extracts, Source, open_extracts, write_table
from wardbook.sources.scratch import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)

log = logging.getLogger(__name__)

TEXT_COLUMNS = "oshpd_id patcnty dsch_yr sex agecatdsch10 race1 ethncty pay_cat diag_p msdrg".split()
AMOUNT_TYPES = {"los": "int", "charge": "bigint"}

# Columns used for fitting and comparison, with each amount replaced by its band.
BANDED_COLUMNS = [*TEXT_COLUMNS, *(f"{name}_band" for name in AMOUNT_TYPES)]

_SIGNIFICANT_BITS = 6


def source_discharges(tables: Extracts) -> DataFrame:
    """Return the twelve modelled fields of each inpatient stay under its first coverage. Missing strings become ``UNKNOWN``."""
    options = AbstractOptions(first_coverage_only=True)
    tables = prefilter_tables(tables, options)
    visits = select_abstract_visits(
        tables,
        options,
        with_county_code(select_patients(tables, options), tables.gazetteer),
    )
    visits = join_payers(with_facility(visits, tables), tables, options.plan_codes)
    discharges = build_diagnosis_rows(
        with_delivery_group(visits, tables.procedure_lines), tables, options, slots=1
    )
    text_exprs = (
        f"coalesce(nullif(string({name}), ''), '{UNKNOWN}') AS {name}"
        for name in TEXT_COLUMNS
    )
    return with_ages(with_dates_and_charges(discharges)).selectExpr(
        *text_exprs, *AMOUNT_TYPES
    )


def with_bands(df: DataFrame) -> DataFrame:
    """Add each amount's power-of-two band as a string column: unknown, below 1, 1, 2 to 3, 4 to 7 and so on."""

    def bucketize(name: str) -> Column:
        return F.coalesce(
            F.when(F.col(name) < 1, 0).otherwise(F.length(F.bin(name))).cast("string"),
            F.lit(UNKNOWN),
        )

    return df.withColumns({f"{name}_band": bucketize(name) for name in AMOUNT_TYPES})


def fit_discharge_model(discharges: DataFrame) -> DataFrame:
    """Fit a network to materialized ``source_discharges``. Each amount is rounded and conditioned on its band."""
    bounds = discharges.agg(
        *(F.array(F.min(name), F.max(name)).alias(name) for name in AMOUNT_TYPES)
    ).first()

    def quantize(name: str) -> Column:
        step_sql = f"shiftleft(1L, greatest(length(bin(abs({name}))) - {_SIGNIFICANT_BITS}, 0))"
        min_value, max_value = map(F.lit, bounds[name])
        clamped = F.least(
            F.greatest(F.expr(f"{name} - {name} % {step_sql}"), min_value), max_value
        )
        return F.when(F.col(name).isNull(), UNKNOWN).otherwise(clamped.cast("string"))

    train_df = with_bands(discharges).withColumns(
        {name: quantize(name) for name in AMOUNT_TYPES}
    )
    return fit_network(
        train_df,
        BANDED_COLUMNS,
        details={name: f"{name}_band" for name in AMOUNT_TYPES},
    )


def sample_discharges(
    spark: SparkSession, model_path: str, num_rows: int | None = None, seed: int = 0
) -> DataFrame:
    """Sample synthetic discharges using only a stored model. ``num_rows`` defaults to the training row count."""
    return _cast_amounts(sample_rows(spark.read.parquet(model_path), num_rows, seed))


def compare_discharges(
    real_df: DataFrame, synthetic_df: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Return the values with the largest count difference for each field and field pair, plus two row-level match counts.

    ``copies`` counts synthetic rows that match a real row on ``BANDED_COLUMNS``. ``twins`` counts real rows that
    match another real row, which gives a baseline for the number of matches expected by chance.
    """
    combined_df = real_df.selectExpr(
        *TEXT_COLUMNS, *AMOUNT_TYPES, "true AS is_real"
    ).union(synthetic_df.selectExpr(*TEXT_COLUMNS, *AMOUNT_TYPES, "false"))
    count_exprs = F.count_if("is_real").alias("real"), F.count_if(
        ~F.col("is_real")
    ).alias("synthetic")
    counts_df, match_counts = materialize_with_metrics(
        with_bands(combined_df).groupBy(BANDED_COLUMNS).agg(*count_exprs),
        copies=F.expr("coalesce(sum(synthetic) FILTER (WHERE real > 0), 0)"),
        twins=F.expr("coalesce(sum(real) FILTER (WHERE real > 1), 0)"),
    )
    pair_exprs = [
        f"'{a}', '{b}', {a}, {b}"
        for a, b in combinations_with_replacement(BANDED_COLUMNS, 2)
    ]
    field_cols = ["field", "other_field"]
    value_cols = ["value", "other_value"]
    stacked_df = counts_df.selectExpr(
        "real", "synthetic", f"stack({len(pair_exprs)}, {', '.join(pair_exprs)})"
    )
    marginals = stacked_df.toDF("real", "synthetic", *field_cols, *value_cols).groupBy(
        *field_cols, *value_cols
    )
    marginals = marginals.agg(
        F.sum("real").alias("real"), F.sum("synthetic").alias("synthetic")
    )
    count_diff = F.struct(
        F.abs(F.col("real") - F.col("synthetic")).alias("gap"),
        *value_cols,
        "real",
        "synthetic",
    )
    return (
        marginals.groupBy(field_cols)
        .agg(F.max(count_diff).alias("largest"))
        .select(*field_cols, "largest.*"),
        match_counts,
    )


def synthetic_discharges(
    spark: SparkSession, source: Source, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Write and return as many synthetic discharges as there are inpatient stays.

    Outputs under ``output/synthetic`` are the ``model``, the ``discharges`` as CSV, and the results of
    ``compare_discharges``: the largest count differences (``gaps``) and the row-level match counts (``copies``).
    """
    folder = f"{resolve_output_folder(spark, output)}/synthetic"
    real_df = materialize(source_discharges(open_extracts(spark, source)))
    write_table(fit_discharge_model(real_df), f"{folder}/model")
    if real_df.isEmpty():
        synthetic_df = _cast_amounts(real_df.selectExpr("*", "0L AS row_no"))
    else:
        synthetic_df = materialize(
            sample_discharges(spark, f"{folder}/model", seed=seed)
        )
    write_csv(synthetic_df, f"{folder}/discharges")
    diffs_df, match_counts = compare_discharges(real_df, synthetic_df)
    write_csv(
        diffs_df.coalesce(1).sortWithinPartitions(F.desc("gap")), f"{folder}/gaps"
    )
    write_csv(
        create_small_dataframe(
            spark, [match_counts.values()], "copies bigint, twins bigint"
        ),
        f"{folder}/copies",
    )
    log.info(
        "%(copies)d synthetic rows equal a real one, and %(twins)d real rows equal another",
        match_counts,
    )
    return synthetic_df


def _cast_amounts(df: DataFrame) -> DataFrame:
    return df.select(
        "row_no",
        *TEXT_COLUMNS,
        *(
            F.col(name).try_cast(dtype).alias(name)
            for name, dtype in AMOUNT_TYPES.items()
        ),
    )
