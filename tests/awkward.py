"""Generate small test extracts with a high rate of edge cases.

All names and identity numbers are synthetic. Values are sampled from small pools, so ties, duplicates,
orphaned foreign keys and boundary values are common. Keys are skewed: one patient, encounter, coverage
and hospital each account for about a third of the referencing rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

INVALID_TIMESTAMPS = [
    "2021-02-30T10:15:00Z",
    "2020-06-01",
    "2020-06-01T10:00:00",
    " 2020-06-01T10:00:00Z",
    "NA",
    None,
]
INVALID_DATES = [
    "1987-02-30",
    "1990-1-05",
    "1990-01-05 ",
    "1990-01-05\n",
    "unknown",
    None,
]
AMOUNTS = [
    "0",
    "-0.50",
    "-12.7",
    "25.00",
    "25",
    "0310.5",
    "9999999.99",
    "10000000",
    "999999999999.99",
]
INVALID_AMOUNTS = [
    "1,204.50",
    "1.234",
    "1e3",
    "+5",
    ".5",
    "5.",
    "1234567890123",
    "٣",
    None,
]
TEXTS = [
    'c/o "Casa Añil", 安居',
    " padded ",
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "😀" * 45,
    "#1",
    "NA",
    None,
]
LANGUAGES = [
    "English",
    "Spanish",
    "Spanish ",
    "english",
    "中文",
    "😀",
    "ｚ",
    "Signs, with a relative's aid",
    None,
]
PROCEDURES = [
    "66348005",
    "85548006",
    "11466000",
    "65200003",
    "169553002",
    "1234567",
    "123456789012345",
    "0042",
    None,
]
DIAGNOSES = [*(str(code) for code in range(100, 112)), "100 ", " 101", None]
WORDS = ["acute", "Acute", "mild", "renal", "cañón", "failure", "type-2", "of", "knee"]

# These dates fall near year ends, a leap day, a daylight saving transition and the jobs' cutoff dates.
ANCHOR_DATES = [
    "2018-12-29",
    "2020-02-26",
    "2020-03-07",
    "2021-02-25",
    "2021-11-28",
    "2022-12-28",
    "2023-12-27",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    encounters = [
        generator.encounter(index) for index in range(generator.SIZES["encounter"])
    ]
    encounters_by_id = {row["encounter_id"]: row for row in encounters}
    return {
        "patients": [
            generator.patient(index) for index in range(generator.SIZES["patient"])
        ],
        "encounters": generator.with_copies(encounters),
        "procedure_lines": generator.numbered(
            generator.with_copies(
                [generator.procedure(encounters_by_id) for _ in range(900)]
            )
        ),
        "claim_lines": generator.numbered(
            generator.with_copies([generator.claim_line() for _ in range(1800)])
        ),
        "coverages": generator.numbered([generator.coverage() for _ in range(220)]),
        "observations": [
            *generator.with_copies(
                [generator.observation(encounters_by_id) for _ in range(1200)]
            ),
            {},
        ],
        "organizations": [
            generator.organization(index)
            for index in range(generator.SIZES["organization"])
        ],
        "payers": [
            {"payer_id": f"payer-{index}", "payer_name": name, "ownership": ownership}
            for index, (name, ownership) in enumerate(_PAYERS)
        ],
        "hospitals": [
            {"hospital_name": name, "facility_id": facility_id}
            for name, facility_id in _HOSPITALS
        ],
        "diagnosis_map": generator.numbered([generator.map_entry() for _ in range(22)]),
        "gazetteer": [
            dict(zip(("city", "county", "county_code"), place)) for place in _PLACES
        ],
        "published_totals": [
            {
                "facility_id": facility_id,
                "report_year": year,
                "sex": sex,
                "discharges": generator.choice([None, 0, 7, 40, 900]),
            }
            for facility_id in ("100000001", "100000022", "345", "999999999")
            for year in (2017, 2019, 2020, 2021, 2023)
            for sex in "FM"
        ],
    }


_PAYERS = [
    ("Corlune", "PRIVATE"),
    ("CORLUNE", "PRIVATE"),
    ("MEDICARE", "GOVERNMENT"),
    ("Medicare ", "GOVERNMENT"),
    ("Medi-Cal", "GOVERNMENT"),
    (None, "GOVERNMENT"),
    ("Drusel", "NO_INSURANCE"),
    ("Jorvel", None),
]
_HOSPITALS = [
    ("NORTH", " 100000001"),
    ("SOUTH", "100000002"),
    ("  SOUTH", "77100000022"),
    ("EAST", "345"),
    ("WEST", "100000004"),
    ("WEST", None),
    (None, "100000005"),
]
_PLACES = [
    ("Cañón", "Kern", "15"),
    ("CAÑÓN", "Kern", "14"),
    ("McOak-by-Sea", "Lake", "17"),
    ("Elm", "Invalid", "03"),
]


class _RandomDataGenerator(random.Random):
    SIZES = {
        "patient": 60,
        "encounter": 420,
        "coverage": 130,
        "organization": 9,
        "payer": len(_PAYERS),
    }

    def mostly(self, value, alternatives):
        return value if self.random() < 0.9 else self.choice(alternatives)

    def id(self, entity):
        index = 0 if self.random() < 0.35 else self.randrange(self.SIZES[entity])
        return self.mostly(
            f"{entity}-{index}", [None, f"{entity}-missing", f"{entity}-gone"]
        )

    def moment(self):
        return datetime.fromisoformat(self.choice(ANCHOR_DATES)) + self.span()

    def span(self):
        hours = self.choice(
            [
                0,
                0,
                12,
                24,
                24,
                48,
                72,
                96,
                30 * 24,
                31 * 24,
                46 * 24,
                47 * 24,
                60 * 24,
                61 * 24,
            ]
        )
        return timedelta(hours=hours, seconds=self.choice([0, 0, 0, 0, 1, -1]))

    def time(self, timestamp):
        return self.mostly(f"{timestamp:%Y-%m-%dT%H:%M:%SZ}", INVALID_TIMESTAMPS)

    def date(self, timestamp):
        return self.mostly(f"{timestamp:%Y-%m-%d}", INVALID_DATES)

    def amount(self):
        return self.mostly(self.choice(AMOUNTS), INVALID_AMOUNTS)

    def wording(self):
        return self.mostly(
            " ".join(self.sample(WORDS, self.randint(1, 5))), [None, "?!"]
        )

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8) + [rows[1]] * 30
        return self.sample(rows, len(rows))

    def numbered(self, rows):
        line_numbers = self.sample(range(-1_000, 400_000), len(rows))
        return [{**row, "line_no": line_no} for row, line_no in zip(rows, line_numbers)]

    def patient(self, index):
        birth_date = self.choice(
            [
                "1973-01-01",
                "1972-12-31",
                "2000-02-29",
                "2008-12-31",
                "2020-02-29",
                "2021-02-28",
                "2031-03-01",
            ]
        )
        return {
            "patient_id": f"patient-{index}",
            "birth_date": self.mostly(birth_date, INVALID_DATES),
            "death_date": self.choice([None, self.date(self.moment())]),
            "ssn": self.choice(
                [
                    None,
                    "999-99-9999",
                    f"900-00-00{self.randrange(10, 30)}",
                    f"9000000{self.randrange(10, 30)}",
                ]
            ),
            "drivers": self.choice([None, f"X{self.randrange(25)}"]),
            "passport": self.choice([None, f"X{self.randrange(25)}"]),
            "race": self.choice(
                [
                    "white",
                    "black",
                    "asian",
                    "native",
                    "hawaiian",
                    "other",
                    "White",
                    None,
                ]
            ),
            "ethnicity": self.choice(["hispanic", "nonhispanic", "Hispanic", None]),
            "gender": self.mostly(self.choice("FFM"), ["f", "Male", None]),
            "address": self.choice(TEXTS),
            "city": self.choice(TEXTS),
            "state_name": self.mostly("California", ["california", "CA", None]),
            "county": self.choice(
                [
                    "Kern County",
                    "Lake",
                    "Ke Countyrn County",
                    "kern",
                    "Invalid County",
                    "no fixed abode",
                    None,
                ]
            ),
            "zip": self.choice(["00501", "93301-1234", "1", None]),
        }

    def encounter(self, index):
        start = self.moment()
        encounter_class = self.mostly(
            self.choice(["inpatient", "inpatient", "emergency"]),
            ["Inpatient", "inpatient ", "home", None],
        )
        return {
            "encounter_id": f"encounter-{index}",
            "began": start,
            "start_time": self.time(start),
            "stop_time": self.time(start + self.span() * self.mostly(1, [-1])),
            "patient_id": self.id("patient"),
            "organization_id": self.id("organization"),
            "payer_id": self.id("payer"),
            "encounter_class": encounter_class,
            "total_claim_cost": self.amount(),
            "payer_coverage": (AMOUNTS + INVALID_AMOUNTS)[index % 11],
            "reason_code": self.choice(DIAGNOSES),
            "reason_description": self.wording(),
        }

    def event(self, encounters_by_id, time_column):
        encounter_id = self.id("encounter")
        encounter = encounters_by_id.get(encounter_id, {})
        return {
            "encounter_id": encounter_id,
            "patient_id": self.mostly(
                encounter.get("patient_id"), [self.id("patient")]
            ),
            time_column: self.time(encounter.get("began", self.moment()) + self.span()),
        }

    def procedure(self, encounters_by_id):
        description = self.choice(
            ["Repair of the knee", "Scan of the knee", "Biopsy", "Review", None]
        )
        return {
            **self.event(encounters_by_id, "start_time"),
            "code": self.choice(PROCEDURES),
            "description": description,
        }

    def observation(self, encounters_by_id):
        vital_sign = self.choice(
            ["Pulse", "pulse", "Systolic pressure", "Breathing rate", "Temperature"]
        )
        description, value = self.choice(
            [
                ("Preferred language", self.choice(LANGUAGES)),
                (vital_sign, self.amount()),
            ]
        )
        units = self.choice(["/min", None])
        return {
            **self.event(encounters_by_id, "obs_time"),
            "description": description,
            "obs_value": value,
            "units": units,
        }

    def claim_line(self):
        received_date = self.moment().strftime(
            self.choice(["%Y-%m-%d", "%m%d%Y", "%Y%m%d"])
        )
        return {
            "claim_id": f"claim-{self.randrange(300)}",
            "service_date": self.date(self.moment()),
            "received_date": self.mostly(
                received_date,
                ["10101010", "02302021", "1022021", "2021-1-02", *INVALID_DATES],
            ),
            "patient_id": self.id("patient"),
            "encounter_id": self.id("encounter"),
            "coverage_id": self.id("coverage"),
            "submitted_amount": self.amount(),
            "diagnosis_code": self.choice(DIAGNOSES[: self.randint(1, len(DIAGNOSES))]),
            "diagnosis_description": self.wording(),
            "present_on_admission": self.choice(["Y", "N", "N", "U", "n", "Yes", None]),
        }

    def coverage(self):
        start = self.moment()
        return {
            "coverage_id": f"coverage-{self.randrange(self.SIZES['coverage'])}",
            "patient_id": self.id("patient"),
            "plan_type": self.choice(
                ["HMO", "HMO", "PPO", "EPO", "POS", "hmo", "PPO ", None]
            ),
            "start_date": self.date(start),
            "end_date": self.date(start + self.span() * self.mostly(1, [-1])),
            "payer_id": self.id("payer"),
        }

    def organization(self, index):
        return {
            "organization_id": f"organization-{index}",
            "organization_name": [
                "NORTH",
                "NORTH",
                "SOUTH",
                "SOUTH",
                "EAST",
                "WEST",
                "north",
                "EAST ",
                None,
            ][index],
            "city": self.choice(["CAÑÓN", "MCOAK-BY-SEA", "ELM ", "NOWHERE", None]),
            "zip": self.choice(["005011234", "933", None]),
        }

    def map_entry(self):
        return {
            "source_code": self.choice(DIAGNOSES),
            "icd_code": self.mostly(
                self.choice(
                    ["A41.9", " I21.4", "J18.9", "N17.9", "S72.001A", "W19.XXXA"]
                ),
                [None, "  "],
            ),
        }
