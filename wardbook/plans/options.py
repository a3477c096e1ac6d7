"""Configuration options for abstract runs, and presets for named studies."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date

from wardbook.functions.codes import PLAN_CODES

INPATIENT, EMERGENCY = "inpatient", "emergency"
REPORTABLE_CLASSES = (
    INPATIENT,
    "outpatient",
    "ambulatory",
    "wellness",
    "virtual",
    "urgentcare",
    EMERGENCY,
)

# Default last date covered by the extracts. Jobs can override it.
END_OF_RECORDS = date(2023, 12, 31)


def require_one_of(value: object, choices: Collection[str], option_name: str) -> None:
    """Raise ValueError if ``value`` is not in ``choices``."""
    if value not in choices:
        raise ValueError(
            f"unknown {option_name} {value!r}; expected one of {', '.join(choices)}"
        )


@dataclass(frozen=True)
class InclusiveRange:
    """An inclusive range of years or ages."""

    first: int
    last: int

    def __post_init__(self):
        if self.first > self.last:
            raise ValueError(
                f"the range {self.first}-{self.last} ends before it starts"
            )

    def __iter__(self) -> Iterator[int]:
        return iter(range(self.first, self.last + 1))

    @classmethod
    def parse(cls, text: str | None) -> InclusiveRange | None:
        """Parse a ``first-last`` string. None means no restriction."""
        if text is None:
            return None
        match = re.fullmatch(r"(\d{1,4})-(\d{1,4})", text.strip())
        if not match:
            raise ValueError(f"expected a range as first-last, got {text!r}")
        return cls(int(match[1]), int(match[2]))


@dataclass(frozen=True)
class Cohort:
    """Filter criteria for a study population. Criteria set to None are not applied."""

    gender: str | None = None
    ages: InclusiveRange | None = None
    state: str | None = None
    city: str | None = None
    mothers_only: bool = False
    as_of: date = END_OF_RECORDS

    @classmethod
    def parse(
        cls,
        gender: str | None = None,
        ages: str | None = None,
        place: str | None = None,
        mothers_only: bool = False,
        as_of: date = END_OF_RECORDS,
    ) -> Cohort:
        """Build a cohort, parsing ``ages`` as ``first-last`` and ``place`` as ``state`` or ``city,state``."""
        city, _, state = (part.strip() for part in (place or "").rpartition(","))
        if place is not None and not state:
            raise ValueError(f"expected a place as state or city,state, got {place!r}")
        return cls(
            gender,
            InclusiveRange.parse(ages),
            state or None,
            city or None,
            mothers_only,
            as_of,
        )


@dataclass(frozen=True)
class AbstractOptions:
    """Row filters and site-specific settings for an abstract.

    Attributes:
        encounter_class: One of ``REPORTABLE_CLASSES``, or None to include all classes.
        years: Keep only the encounters discharged in these years.
        cohort: Keep only the encounters of patients in this cohort.
        first_coverage_only: Emit one row per encounter instead of one per billed coverage.
        stable_patient_numbers: Assign one patient number per SSN instead of the running distinct count of SSNs.
        translate_procedures: Map every procedure to a seven-character code.
        complete: Translate procedures, assign a DRG to every discharge, and populate fields left empty by default.
        country: The country code applied to every patient address.
        plan_codes: Mapping from insurer name to plan number.
    """

    encounter_class: str | None = INPATIENT
    years: InclusiveRange | None = None
    cohort: Cohort | None = None
    first_coverage_only: bool = False
    stable_patient_numbers: bool = False
    translate_procedures: bool = False
    complete: bool = False
    country: str = "US"
    plan_codes: Mapping[str, str] = field(default_factory=PLAN_CODES.copy)

    def __post_init__(self):
        if self.encounter_class is not None:
            require_one_of(self.encounter_class, REPORTABLE_CLASSES, "encounter class")


@dataclass(frozen=True)
class StudyPreset:
    """A preset that overrides the cohort, encounter class and layout of a run."""

    cohort: Cohort
    encounter_class: str
    layout: str


STUDY_PRESETS = {
    "contraception": StudyPreset(
        Cohort.parse("F", "15-50", "California", mothers_only=True),
        EMERGENCY,
        "discharge",
    ),
}
