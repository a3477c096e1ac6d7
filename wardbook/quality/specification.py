"""Validate fixed-width records before they are submitted to the state.

The rules cover the record layout, the code sets and the cross-field consistency of a discharge.
They are declared in two dictionaries, so adding a state rule takes one more entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions import codes
from wardbook.functions.dates import age_in_years
from wardbook.functions.literals import string_array
from wardbook.functions.parsing import date_from_mdy, date_from_ymd, is_full_match
from wardbook.layouts import DIAGNOSIS_FIELDS, SUBMISSION
from wardbook.operators.sizing import create_small_dataframe
from wardbook.plans.grouping import body_system, conflicts_with_age, conflicts_with_sex
from wardbook.plans.options import AbstractOptions
from wardbook.plans.publishing import SUBMISSION_FIXED_WIDTH, publish_abstract
from wardbook.plans.translation import PCS_CODE_PATTERN
from wardbook.quality.edits import failed_rules
from wardbook.sources.extracts import Source, write_table
from wardbook.sources.fixed_width import split_records
from wardbook.sources.scratch import resolve_output_folder

# An ICD-10-CM code is reported without its dot.
DIAGNOSIS_PATTERN = r"[A-Z]\d[0-9A-Z]{1,5}"

# The regex that each field's unpadded value must match. A mismatch fails the rule ``FIELD_form``.
FIELD_PATTERNS = {
    "typcare": "[13456]",
    "oshpd_id": r"\d{6}",
    "sex": "[FMU]",
    "ethncty": "E1|E2|99",
    "race1": f"({'|'.join(codes.RACE_CODES.values())}){{1,5}}|99",
    "unused1": "",
    "srcpo_ns": "|".join(codes.POINTS_OF_ORIGIN),
    "srcroute_ns": "[123]",
    "admtype_ns": "|".join(codes.ADMISSION_TYPES),
    "diag_p": DIAGNOSIS_PATTERN,
    "external_causes": r"([V-Y]\d[0-9A-Z ]{5}[YNUW ])*([V-Y]\d[0-9A-Z]{1,5})?",
    "ssn": r"\d{9}",
    "disp": "|".join(codes.DISPOSITIONS),
    "charge": r"\d{1,7}",
    "abstrec": "[0-9A-Za-z-]*",
    "dnr": "[YN]",
    "pay_cat_plain": "0[1-9]",
    "pay_type": "[0-3]",
    "pay_plan": r"\d{4}",
    "pls_wrtin": "[ -~]+",
    "address": "[ -~]+",
    "city": "[ -~]+",
    "state_name": "[A-Z]{2}",
    "patzip": r"\d{5}|XXXXX|YYYYY|ZZZZZ",
    "country": "[A-Z]{2}",
    "homeless": "[YNU]",
    "unused2": "",
}

# The SQL failure condition of each record-level rule. A comparison with an unparseable value doesn't fail.
RECORD_RULES = {
    "bthdate_form": "born IS NULL",
    "admission_date_form": "admitted IS NULL",
    "discharge_date_form": "discharged IS NULL",
    "other_diagnosis_form": rf"exists(slice(diagnoses, 2, 24), code -> code NOT RLIKE r'\A{DIAGNOSIS_PATTERN}\z')",
    "present_on_admission_form": "exists(flags, flag -> flag NOT IN ('Y', 'N', 'U', 'W'))",
    "procedure_code_form": rf"exists(procedures, code -> code NOT RLIKE r'\A{PCS_CODE_PATTERN}\z')",
    "procedure_date_form": "size(array_compact(procedure_days)) < size(array_compact(procedure_dates))",
    "admitted_before_birth": "admitted < born",
    "discharged_before_admission": "discharged < admitted",
    "older_than_120": "admitted >= add_months(born, 121 * 12)",
    "newborn_not_born_on_admission": "admtype_ns = '4' AND admitted != born",
    "newborn_point_of_origin": "admtype_ns = '4' AND srcpo_ns NOT IN ('5', '6')",
    "emergency_route_without_emergency": "srcroute_ns IN ('1', '2') AND admtype_ns IN ('3', '4')",
    "coverage_disagrees_with_payer": "(pay_cat_plain IN ('07', '08', '09')) != (pay_type = '0')",
    "plan_without_managed_care": "pay_type IN ('0', '2', '3') AND pay_plan != '0000'",
    "managed_care_without_plan": "pay_type = '1' AND pay_plan = '0000'",
    "repeated_diagnosis": "size(array_distinct(array_compact(diagnoses))) < size(array_compact(diagnoses))",
    "gap_in_diagnoses": "slice(diagnoses, 1, size(array_compact(diagnoses))) != array_compact(diagnoses)",
    "gap_in_procedures": "slice(procedures, 1, size(array_compact(procedures))) != array_compact(procedures)",
    "flag_without_diagnosis": (
        "exists(arrays_zip(diagnoses, flags), it -> isnull(it.diagnoses) AND isnotnull(it.flags))"
    ),
    "diagnosis_without_flag": (
        "exists(arrays_zip(diagnoses, flags), it -> isnotnull(it.diagnoses) AND isnull(it.flags))"
    ),
    "diagnosis_impossible_for_sex": "has_sex_conflict",
    "diagnosis_impossible_at_age": "has_age_conflict",
    "procedure_impossible_for_sex": (
        "exists(procedures, code -> sex = 'M' AND code RLIKE '^(1|0U)' OR sex = 'F' AND code RLIKE '^0V')"
    ),
    "procedure_days_disagree_with_dates": (
        "exists(arrays_zip(procedure_days, offsets), "
        "it -> coalesce(it.offsets, '') != string(datediff(it.procedure_days, admitted)))"
    ),
    "procedure_without_date": (
        "exists(arrays_zip(procedures, procedure_dates), it -> isnull(it.procedures) != isnull(it.procedure_dates))"
    ),
    "procedure_outside_stay": "exists(procedure_days, day -> day < date_sub(admitted, 3) OR day > discharged)",
}

LENGTH_RULE = "record_length"
RULE_NAMES = (LENGTH_RULE, *(f"{name}_form" for name in FIELD_PATTERNS), *RECORD_RULES)


def with_failed_rules(lines: DataFrame) -> DataFrame:
    """Validate the lines in ``value`` and add ``failed_rules``. A wrong-length line fails only the length rule."""

    def build_slot_array(part: str) -> Column:
        return F.array(
            *(
                field.name
                for field in SUBMISSION
                if field.slot and field.slot.part == part
            )
        )

    diagnoses, flags = (F.array(*names) for names in zip(*DIAGNOSIS_FIELDS))
    records = split_records(lines, SUBMISSION).withColumns(
        {
            "born": date_from_mdy("bthdate"),
            "admitted": date_from_ymd("admission_date"),
            "discharged": date_from_ymd("discharge_date"),
            "diagnoses": diagnoses,
            "flags": flags,
            "procedures": build_slot_array("code"),
            "procedure_dates": build_slot_array("proc_date"),
            "procedure_days": F.transform(build_slot_array("proc_date"), date_from_ymd),
            "offsets": build_slot_array("proc_days"),
            "systems": F.transform(F.array_compact(diagnoses), body_system),
        }
    )
    records = records.withColumn("age", age_in_years("born", "admitted")).withColumns(
        {
            "has_sex_conflict": F.exists(
                "systems", lambda system: conflicts_with_sex(system, F.col("sex"))
            ),
            "has_age_conflict": F.exists(
                "systems", lambda system: conflicts_with_age(system, F.col("age"))
            ),
        }
    )
    rules = {
        f"{name}_form": ~is_full_match(F.coalesce(name, F.lit("")), pattern)
        for name, pattern in FIELD_PATTERNS.items()
    }
    rules |= {name: F.expr(condition) for name, condition in RECORD_RULES.items()}
    has_valid_length = F.length("value") == SUBMISSION.record_length
    failures = F.when(has_valid_length, failed_rules(rules)).otherwise(
        F.array(F.lit(LENGTH_RULE))
    )
    return records.select(*lines.columns, failures.alias("failed_rules"))


def check_submission(lines: DataFrame, output: str | None = None) -> DataFrame:
    """Validate ``lines`` and return the failure count and failure rate of every rule.

    Each line's failed rules and other columns are written to ``output/specification_check``. The line
    text is kept only for lines that fail at least one rule.
    """
    spark = lines.sparkSession
    validated = with_failed_rules(lines).withColumn(
        "value", F.when(F.size("failed_rules") > 0, F.col("value"))
    )
    validated = write_table(
        validated, f"{resolve_output_folder(spark, output)}/specification_check"
    )
    zero_count_row = create_small_dataframe(
        spark, [([], 0)], "failed_rules array<string>, count bigint"
    )
    return (
        validated.groupBy("failed_rules")
        .count()
        .union(zero_count_row)
        .withColumn("rule_name", F.explode(string_array(RULE_NAMES)))
        .groupBy("rule_name")
        .agg(
            F.sum("count").alias("records"),
            F.expr(
                "sum(if(array_contains(failed_rules, rule_name), count, 0)) AS failures"
            ),
        )
        .withColumn("failure_rate", F.try_divide("failures", "records"))
    )


def state_specification_check(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: AbstractOptions | None = None,
) -> DataFrame:
    """Publish the fixed-width submission and validate the written files; see ``check_submission``.

    This reports the invalid values that a plain submission passes through. ``conforming_submission`` corrects them.
    """
    output = resolve_output_folder(spark, output)
    published = publish_abstract(spark, source, output, SUBMISSION_FIXED_WIDTH, options)
    return check_submission(spark.read.text(published.path), output)
