"""Translate procedure codes to exactly seven characters, so that none are truncated in the submission.

Source codes have up to fifteen digits, and truncating them can make different procedures collide.
Each is assigned an ICD-10-PCS code using the first ``basis`` that applies:

- ``drawn``: a contraceptive, whose reporting code is sampled per line.
- ``crosswalk``: a delivery procedure, or a code in the optional table ``procedure_map``.
- ``description``: the most frequent description names the operation. That gives the section, body system and
  root operation. The last four characters would require the medical chart, so they only disambiguate source codes.
- ``provisional``: nothing matches. The code uses a section that doesn't exist in ICD-10-PCS, so that
  the specification check rejects it until it is mapped.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.codes import (
    BIRTH,
    CESAREAN,
    CONTRACEPTIVE_RECODES,
    EPISIOTOMY,
    recode,
)
from wardbook.functions.draws import uniform_hash
from wardbook.functions.literals import string_array
from wardbook.functions.parsing import is_full_match
from wardbook.operators.joins import latest_per_key, join_dimension
from wardbook.plans.encounters import ENCOUNTER_KEY
from wardbook.plans.procedures import reported_procedure_code
from wardbook.sources.delimited import write_csv
from wardbook.sources.extracts import Extracts, Source, open_extracts
from wardbook.sources.scratch import materialize, resolve_output_folder

log = logging.getLogger(__name__)

# ICD-10-PCS character set, sections and delivery procedure codes.
ALPHABET = "0123456789ABCDEFGHJKLMNPQRSTUVWXYZ"
SECTIONS = "0123456789BCDFGHX"
PCS_CODE_PATTERN = f"[{SECTIONS}][{ALPHABET}]{{6}}"
DELIVERY_PROCEDURES = {BIRTH: "10E0XZZ", EPISIOTOMY: "0W8NXZZ", CESAREAN: "10D00Z1"}
PROVISIONAL_SECTION = "Z"

# Section, body system and root operation by keyword pattern. A dot is a placeholder for the organ's body system.
OPERATIONS = {
    "amputation": "0Y6",
    "biopsy|excision": "0.B",
    "bypass": "0.1",
    "drainage|aspiration": "0.9",
    "fusion": "0SG",
    r"inspection|\w+scopy": "0.J",
    "repair|suture": "0.Q",
    "replacement": "0.R",
    r"resection|\w+ectomy": "0.T",
    "transplant": "0.Y",
    "transfusion": "302",
    "injection|infusion|vaccination": "3E0",
    "measurement|monitoring": "4A0",
    "dialysis|ventilation": "5A1",
    "x-ray|radiography": "BW0",
    "mri|magnetic resonance": "BW3",
    "ultrasound|sonography": "BW4",
    "scan|tomography": "BW2",
    "review|examination|assessment|screening": "8E0",
}

# Body systems of the medical and surgical section, by organ. Unmatched organs default to GENERAL_REGIONS.
BODY_SYSTEMS = {
    "brain": "0",
    "heart|coronary|cardiac": "2",
    "eye": "8",
    r"lung|bronch\w+": "B",
    r"stomach|colon\w*|intestine|append\w+": "D",
    "liver|gallbladder|pancreas": "F",
    "skin|breast": "H",
    "shoulder|elbow|wrist": "R",
    "hip|knee|ankle": "S",
    "kidney|bladder": "T",
    r"uterus|ovary|hyster\w+": "U",
    r"prostat\w+": "V",
}
GENERAL_REGIONS = "W"


def procedure_crosswalk(tables: Extracts) -> DataFrame:
    """Return each ``source_code`` in use with its ``translation``, ``basis``, ``lines`` count and ``description``.

    Unknown characters are hashed from the source code, so they stay stable as other codes are added or
    removed, and the last character resolves rare prefix collisions. Contraceptives have no single
    translation. Malformed codes in ``procedure_map`` are ignored.
    """
    source_codes = _get_source_codes(tables.procedure_lines)
    mapped_code = recode("source_code", DELIVERY_PROCEDURES)
    if (procedure_map := tables.optional("procedure_map")) is not None:
        current_map = latest_per_key(procedure_map, ["source_code"], "line_no").where(
            is_full_match("pcs_code", PCS_CODE_PATTERN)
        )
        source_codes = source_codes.join(current_map, "source_code", "left")
        mapped_code = F.coalesce("pcs_code", mapped_code)

    body_system = F.coalesce(
        _match_description_keywords(BODY_SYSTEMS), F.lit(GENERAL_REGIONS)
    )
    operation = F.replace(
        _match_description_keywords(OPERATIONS), F.lit("."), body_system
    )
    code_hash = uniform_hash(["source_code"], "provisional")
    provisional_stem = F.concat(
        F.lit(PROVISIONAL_SECTION), _encode_pcs_digits(code_hash, 5)
    )
    stems = source_codes.withColumns(
        {"listed": mapped_code, "operation": operation}
    ).withColumn(
        "stem",
        F.coalesce(
            F.substring("listed", 1, 6),
            F.concat("operation", _encode_pcs_digits(code_hash, 3)),
            provisional_stem,
        ),
    )
    stem_window = Window.partitionBy("stem")
    unused_suffixes = F.array_except(
        string_array(ALPHABET[:-1]),
        F.collect_set(F.substring("listed", 7, 1)).over(stem_window),
    )
    suffix_idx = (
        F.count_if(F.col("listed").isNull())
        .over(stem_window.orderBy("source_code"))
        .cast("int")
        - 1
    )
    suffix = F.coalesce(
        F.get(unused_suffixes, suffix_idx),
        F.raise_error("too many unmapped procedure codes; supply a procedure_map"),
    )
    is_contraceptive = F.col("source_code").isin(*CONTRACEPTIVE_RECODES)
    basis = (
        F.when(is_contraceptive, "drawn")
        .when(F.col("listed").isNotNull(), "crosswalk")
        .when(F.col("operation").isNotNull(), "description")
        .otherwise("provisional")
    )
    translation = F.when(
        ~is_contraceptive, F.coalesce("listed", F.concat("stem", suffix))
    )
    return stems.select(
        "source_code",
        translation.alias("translation"),
        basis.alias("basis"),
        "lines",
        "description",
    )


def with_translated_codes(lines: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Replace the reported ``code`` of lines that have a ``source_code``, and add its ``basis``."""
    translated = join_dimension(
        lines,
        crosswalk.drop("lines", "description"),
        "source_code",
        spread_by="line_no",
    )
    return translated.withColumn("code", F.coalesce("translation", "code")).drop(
        "translation"
    )


def procedure_code_translation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return every procedure line with its seven-character code, which is null only if the source code is null.

    The crosswalk is written to ``output/procedure_crosswalk`` as a worklist for medical coders, and the
    percentage of lines per basis is logged.
    """
    tables = open_extracts(spark, source)
    crosswalk = materialize(procedure_crosswalk(tables))
    write_csv(crosswalk, f"{resolve_output_folder(spark, output)}/procedure_crosswalk")
    counts = {"provisional": 0} | dict(
        crosswalk.groupBy("basis").agg(F.sum("lines")).collect()
    )
    for basis, count in sorted(counts.items()):
        log.info(
            "%s: %.1f%% of coded procedure lines",
            basis,
            100 * count / max(sum(counts.values()), 1),
        )
    lines = tables.procedure_lines.withColumns(
        {"source_code": F.col("code"), "code": reported_procedure_code()}
    )
    return with_translated_codes(lines, crosswalk).select(
        "line_no", ENCOUNTER_KEY, "source_code", "code", "basis"
    )


def _get_source_codes(procedure_lines: DataFrame) -> DataFrame:
    """Return each code with its line count and most frequent description, breaking ties lexicographically."""
    description = F.col("description")
    description_counts = (
        procedure_lines.dropna(subset="code")
        .groupBy(F.col("code").alias("source_code"), description)
        .count()
    )
    most_frequent = F.min_by(
        description,
        F.when(description.isNotNull(), F.struct(-F.col("count"), description)),
    )
    return description_counts.groupBy("source_code").agg(
        F.sum("count").alias("lines"), most_frequent.alias("description")
    )


def _match_description_keywords(mapping: Mapping[str, str]) -> Column:
    return F.coalesce(
        *(
            F.when(
                F.col("description").rlike(rf"(?i)\b({pattern})\b"), mapping[pattern]
            )
            for pattern in mapping
        )
    )


def _encode_pcs_digits(number: Column, length: int) -> Column:
    digits = (
        F.floor(number / len(ALPHABET) ** power) % len(ALPHABET)
        for power in reversed(range(length))
    )
    return F.concat(
        *(F.substring(F.lit(ALPHABET), digit.cast("int") + 1, 1) for digit in digits)
    )
