"""Declarative definitions of the state-mandated record layouts, and projection of DataFrames onto them.

Field names, titles, order and widths are fixed by the state. A layout may declare fields that have
no source column in the input; these are output as null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 25
EXTERNAL_CAUSE_SLOTS = 12


@dataclass(frozen=True)
class Slot:
    """The source of a repeated field: one struct field of one element of an array column."""

    array: str
    index: int
    part: str


@dataclass(frozen=True)
class Field:
    """A layout field, populated from the column of the same name or from ``slot``."""

    name: str
    title: str
    width: int
    data_type: str = "string"
    slot: Slot | None = None
    heading: str | None = None
    right_aligned: bool = False
    drawn: bool = False
    verbose_only: bool = False

    @property
    def source_column(self) -> str:
        """The input column required to populate this field."""
        return self.slot.array if self.slot else self.name

    @property
    def source_sql(self) -> str:
        """The SQL expression that reads this field from its source column."""
        return (
            f"get({self.slot.array}, {self.slot.index}).{self.slot.part}"
            if self.slot
            else self.name
        )


@dataclass(frozen=True)
class Layout:
    """An ordered list of fields."""

    fields: tuple[Field, ...]

    def __iter__(self) -> Iterator[Field]:
        return iter(self.fields)

    def __len__(self) -> int:
        return len(self.fields)

    @property
    def record_length(self) -> int:
        """The length of a fixed-width record, in characters."""
        return sum(field.width for field in self)

    def positions(self) -> list[tuple[Field, int]]:
        """Return each field with its 1-based start position in a fixed-width record."""
        return list(zip(self, accumulate((field.width for field in self), initial=1)))

    def header(self, descriptive: bool) -> dict[str, str]:
        """Map field names to CSV headers: full titles, or the short names that researchers' programs expect."""
        return {
            field.name: field.title if descriptive else field.heading or field.name
            for field in self
        }

    def unfilled(self, df: DataFrame) -> list[str]:
        """Return the names of the fields whose source column is missing from ``df``."""
        available_columns = set(df.columns)
        return [
            field.name for field in self if field.source_column not in available_columns
        ]

    def project(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select the ``keep`` columns, then every field in layout order, cast to its declared type."""
        missing_fields = set(self.unfilled(df))
        field_exprs = (
            f"CAST({'NULL' if field.name in missing_fields else field.source_sql} AS {field.data_type}) AS {field.name}"
            for field in self
        )
        return df.selectExpr(*keep, *field_exprs)

    def texts(
        self,
        df: DataFrame,
        formatter: Callable[[Field, str], str] | None = None,
        blank_draws: bool = False,
    ) -> Column:
        """Return all field values in layout order as one string array, with nulls as empty strings.

        ``formatter`` optionally wraps each field's SQL expression, for example to pad it. ``blank_draws``
        blanks the randomly sampled fields. Most slots of most rows are unused, so only the populated
        ones are computed and the rest are padded with a constant.
        """
        available_columns = set(df.columns)

        def array_sql(fields: list[Field], value_sql: Callable[[Field], str]) -> str:
            exprs = []
            for field in fields:
                is_blank = field.source_column not in available_columns or (
                    blank_draws and field.drawn
                )
                expr = (
                    "''"
                    if is_blank
                    else f"coalesce(CAST({value_sql(field)} AS string), '')"
                )
                exprs.append(formatter(field, expr) if formatter else expr)
            return f"array({', '.join(exprs)})"

        arrays = []
        for column, group in groupby(
            self, key=lambda field: field.slot and field.slot.array
        ):
            group_fields = list(group)
            if column not in available_columns:
                arrays.append(array_sql(group_fields, lambda field: field.name))
                continue
            slot_fields = [
                field
                for field in group_fields
                if field.slot.index == group_fields[0].slot.index
            ]
            n_slots = len(group_fields) // len(slot_fields)
            used_slots = f"slice(coalesce({column}, array()), {group_fields[0].slot.index + 1}, {n_slots})"
            arrays.append(
                f"flatten(transform({used_slots}, it -> {array_sql(slot_fields, lambda field: 'it.' + field.slot.part)}))"
            )
            arrays.append(
                f"flatten(array_repeat({array_sql(slot_fields, lambda field: 'NULL')}, {n_slots} - size({used_slots})))"
            )
        return F.expr(f"concat({', '.join(arrays)})")


def _diagnosis_fields(width: int) -> Iterator[Field]:
    yield Field("diag_p", "Principal Diagnosis", width)
    yield Field("poa_p", "Present on Admission for Principal Diagnosis", 1)
    for n in range(1, SLOTS):
        yield Field(
            f"odiag{n}", f"Diagnosis {n}", width, slot=Slot("diagnoses", n, "icd_code")
        )
        yield Field(
            f"opoa{n}", f"Present on Admission {n}", 1, slot=Slot("diagnoses", n, "poa")
        )


def _procedure_slot_fields(
    index: int, code_name: str, date_name: str, days_name: str, title_template: str
) -> Iterator[Field]:
    yield Field(
        code_name,
        title_template.format("Code"),
        7,
        slot=Slot("procedures", index, "code"),
        drawn=True,
    )
    yield Field(
        date_name,
        title_template.format("Date"),
        8,
        slot=Slot("procedures", index, "proc_date"),
    )
    yield Field(
        days_name,
        title_template.format("Days"),
        8,
        "int",
        slot=Slot("procedures", index, "proc_days"),
    )


def _procedure_fields() -> Iterator[Field]:
    yield from _procedure_slot_fields(
        0, "proc_p", "proc_pdt", "proc_pdy", "Principal Procedure {}"
    )
    for n in range(1, SLOTS):
        yield from _procedure_slot_fields(
            n, f"oproc{n}", f"procdt{n}", f"procdy{n}", f"Procedure {{}} {n}"
        )


def _external_cause_fields() -> Iterator[Field]:
    for n in range(1, EXTERNAL_CAUSE_SLOTS + 1):
        title = f"External Causes of Morbidity {n}"
        yield Field(f"ecm{n}", title, 8, slot=Slot("causes", n - 1, "icd_code"))
        yield Field(f"epoa{n}", f"POA - {title}", 1, slot=Slot("causes", n - 1, "poa"))


# The patient discharge file that the state releases to researchers: 213 fields.
DISCHARGE = Layout(
    (
        Field("typcare", "Type of Care", 1),
        Field("oshpd_id", "Facility Identification Number", 6),
        Field("oshpd_id9", "Facility Identification Number Long", 9),
        Field("hplzip", "Hospital Zip Code", 5),
        Field("hplcnty", "Hospital County", 2),
        Field("data_id", "Data Set Identification Number", 10, "bigint"),
        Field("pat_id", "Patient Identification Number", 12, "bigint"),
        Field("bthdate", "Date of Birth", 8),
        Field("dob_raw", "Date of Birth Raw", 8),
        Field("agdyadm", "Age in Days at Admission", 8, "int"),
        Field("agdydsch", "Age in Days at Discharge", 8, "int"),
        Field("agyradm", "Age in Years at Admission", 8, "int"),
        Field("agyrdsch", "Age in Years at Discharge", 8, "int"),
        Field("agecatadm", "Age Range at Admission", 2),
        Field("agecatdsch", "Age Range at Discharge", 2),
        Field("agecatdsch10", "Age in Years at Discharge 10", 2),
        Field("sex", "Sex", 1),
        Field("ethncty", "Ethnicity", 2),
        Field("race1", "Race", 2),
        *(Field(f"race{n}", f"Race {n}", 2) for n in range(2, 6)),
        Field("race_aman", "Race American Indian", 1),
        Field("race_asian", "Race Asian", 1),
        Field("race_black", "Race Black", 1),
        Field("race_nhpi", "Race NHPI", 1),
        Field("race_white", "Race White", 1),
        Field("race_other", "Race Other", 1),
        Field("race_grp", "Normalized Ethnicity", 1),
        Field("admtdate", "Admission Date", 8),
        Field("admtday", "Admission Day of the Week", 1, "int"),
        Field("admtmth", "Admission Month", 2, "int"),
        Field("qtr_adm", "Admission Quarter", 1, "int"),
        Field("admtyr", "Admission Year", 4, "int"),
        Field("dschdate", "Discharge Date", 8),
        Field("mth_dsch", "Discharge Month", 2, "int"),
        Field("qtr_dsch", "Discharge Quarter", 1, "int"),
        Field("dsch_yr", "Discharge Year", 4, "int"),
        Field("counter", "Counter", 8, "bigint"),
        Field("los", "Length Of Stay", 8, "int"),
        Field("los_adj", "Adjusted Length of Stay", 8, "int"),
        Field("srcpo_ns", "Point of Origin", 1, drawn=True),
        Field("srcroute_ns", "Route of Admission", 1, drawn=True),
        Field("admtype_ns", "Type of Admission", 1, drawn=True),
        Field("mdc", "Major Diagnostic Category", 2, heading="MDC"),
        Field("msdrg", "Medicare Severity-Diagnosis Related Group", 3, heading="MSDRG"),
        Field("cat_code", "MS-DRG Category", 1, heading="cat-code"),
        Field("sev_code", "MS-DRG Severity Code", 1, heading="sev-code"),
        Field("grouper", "MS-DRG Grouper Version", 4),
        *_diagnosis_fields(width=8),
        *_procedure_fields(),
        *_external_cause_fields(),
        Field("ssn", "Social Security Number", 9),
        Field("rln", "Record Linkage Number", 9),
        Field("disp", "Disposition of Patient", 2, drawn=True),
        Field("charge", "Total Charges", 8, "bigint"),
        Field("charge_adj", "Total Charges Adjusted", 8, "bigint"),
        Field("abstrec", "Abstract Record Number", 12),
        Field("dnr", "Prehospital Care & Resuscitation - DNR Order", 1, drawn=True),
        Field("pay_cat", "Payer Category", 2),
        Field("pay_type", "Type of Coverage", 1),
        Field("pay_plan", "Plan Code Number", 4),
        Field("pls_abbr", "Preferred Language Spoken", 3, drawn=True),
        Field("pls_wrtin", "Preferred Language Spoken Write In", 24, drawn=True),
        Field("patcnty", "Patient Address - County", 2),
        Field("patzip", "Patient Address - Zip Code", 5),
    )
)

# The inpatient record that hospitals submit to the state, with five extra fields for validation: 159 fields.
VERBOSE_SUBMISSION = Layout(
    (
        Field("typcare", "Type of Care", 1),
        Field("oshpd_id", "Facility Identification Number", 6),
        Field("facility_name", "Facility Name", 0, verbose_only=True),
        Field("bthdate", "Date of Birth", 8),
        Field("sex", "Sex", 1),
        Field("ethncty", "Ethnicity", 2),
        Field("race1", "Race", 10),
        Field("unused1", "Not in Use 1", 5),
        Field("admission_date", "Admission Date", 12),
        Field("srcpo_ns", "Point of Origin", 1, drawn=True),
        Field("srcroute_ns", "Route of Admission", 1, drawn=True),
        Field("admtype_ns", "Type of Admission", 1, drawn=True),
        Field("discharge_date", "Discharge Date", 12),
        *_diagnosis_fields(width=7),
        Field("diagnosis_codes", "Diagnosis Codes", 0, verbose_only=True),
        Field("poa_flags", "Present on Admission", 0, verbose_only=True),
        *_procedure_fields(),
        Field("procedure_codes", "Procedure Codes", 0, drawn=True, verbose_only=True),
        Field("procedure_dates", "Procedure Dates", 0, verbose_only=True),
        Field(
            "external_causes",
            "External Causes of Morbidity and Present on Admission",
            96,
        ),
        Field("ssn", "Patient SSN", 9),
        Field("disp", "Disposition of Patient", 2, drawn=True),
        Field("charge", "Total Charges", 8, "bigint", right_aligned=True),
        Field("abstrec", "Abstract Record Number", 12),
        Field("dnr", "Prehospital Care & Resuscitation - DNR Order", 2, drawn=True),
        Field("pay_cat_plain", "Payer Category", 2),
        Field("pay_type", "Type of Coverage", 1),
        Field("pay_plan", "Plan Code Number", 4, right_aligned=True),
        Field("pls_wrtin", "Preferred Spoken Language", 24, drawn=True),
        Field("address", "Patient Address - Address Number and Street Name", 40),
        Field("city", "Patient Address - City", 30),
        Field("state_name", "Patient Address - State", 2),
        Field("patzip", "Patient Address - Zip Code", 5),
        Field("country", "Patient Address - Country Code", 2),
        Field("homeless", "Patient Address - Homeless Indicator", 1),
        Field("unused2", "Not in Use 2", 356),
    )
)

# The same record as the state receives it: 154 fields, 1431 characters.
SUBMISSION = Layout(
    tuple(field for field in VERBOSE_SUBMISSION if not field.verbose_only)
)

# The code and present-on-admission field names for each diagnosis slot, in both layouts.
DIAGNOSIS_FIELDS = (
    ("diag_p", "poa_p"),
    *((f"odiag{n}", f"opoa{n}") for n in range(1, SLOTS)),
)

# The code field name for each procedure slot, in both layouts.
PROCEDURE_CODE_FIELDS = tuple(
    field.name for field in _procedure_fields() if field.slot.part == "code"
)
