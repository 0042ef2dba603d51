"""Generate a small synthetic test extract with many ties, boundary cases and malformed records."""

import base64
import json
import math
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support.plain_json import parse, text
from tests.support.tables import NOW, read_rows, parse_utc, write_extract

_TICK = timedelta(microseconds=1)
_ANCHOR_TIMES = (
    NOW,
    NOW - timedelta(days=3650),
    parse_utc("2024-01-01"),
    parse_utc("2023-03-31T12:00"),
    parse_utc("2006-01-01"),
)
_SPANS = [timedelta(days=days) for days in (0, 0, 1, 7, 14, 30, 365)] + [
    timedelta(hours=5)
]
_CODES = {
    "condition": ("C001", "C002", "C003", "C004", "E001"),
    "medication": ("M001", "M002", "M009"),
    "procedure": ("P001", "P002", "wellness"),
    "immunization": ("V001", "V002", "V003", "V006"),
    "allergy": ("A001", "A002"),
    "careplan": ("K001", "K002"),
    "imaging": ("I001",),
    "device": ("D001",),
    "supply": ("S001",),
    "home visit+": ("X 1",),
}
_MEASURES = (
    "8867-4",
    "8480-6",
    "8302-2",
    "29463-7",
    "39156-5",
    "L001",
    "L002",
    "L003",
    "L006",
    "L007",
    "69453-9",
)
_VALUES = (
    None,
    math.nan,
    math.inf,
    -0.04,
    0.25,
    1.15,
    7.5,
    30.0,
    55.0,
    60.0,
    126.0,
    140.0,
    160.0,
    200.0,
)
_TEXTS = (
    None,
    "",
    " Primary care,\r\nfollow-up\t",
    'Walk-in "CLINICAL" visit',
    "Emergency\rroom\n",
    "#1 \\ naïve 🩺",
)
_WRONG_TYPES = (
    None,
    7,
    -2.35,
    1e3,
    0.005,
    True,
    "",
    "12",
    "2025-12-30T23:59:59.9999999-01:00",
    [],
    [None, 3],
    {},
    {"0": "x"},
)


class _ExtractBuilder:
    def __init__(self, sample_dir: str, seed: int):
        self.sample_dir = sample_dir
        self.random = random.Random(seed)
        self.fixed = {
            table: [
                {name: self.with_holes(value) for name, value in row.items()}
                for row in read_rows(sample_dir, table)
            ]
            for table in ("concepts", "payers", "places")
        }
        self.patient_ids = [f"p{index:02d}" for index in range(60)]

    def pick(self, *choices):
        return self.random.choice(choices)

    def with_holes(self, value):
        """Return a list with a duplicate element and a null appended, or a struct with random fields set to null."""
        if isinstance(value, list):
            return [*map(self.with_holes, value + value[:1]), None]
        if isinstance(value, dict):
            return {
                name: None if self.random.random() < 0.05 else field
                for name, field in value.items()
            }
        return value

    def several(self, max_size: int, factory) -> list | None:
        return self.pick(
            None,
            *(
                [factory() for _ in range(self.random.randint(0, max_size))]
                for _ in range(5)
            ),
        )

    def time(self):
        return (
            self.pick(*_ANCHOR_TIMES)
            - self.pick(*_SPANS)
            + self.pick(-1, 0, 0, 0, 1) * _TICK
        )

    def interval(self, start_col: str = "start_ts", stop_col: str = "stop_ts") -> dict:
        start = self.time()
        return {
            start_col: start,
            stop_col: self.pick(
                None,
                self.time(),
                start + self.pick(*_SPANS),
                start + self.pick(*_SPANS),
            ),
        }

    def owner(self) -> str:
        """Pick a skewed patient ID: one patient gets a third of all rows, and some rows are orphaned."""
        return self.pick(
            "p00",
            self.pick(*self.patient_ids[:8], "stranger"),
            self.pick(*self.patient_ids),
        )

    def visit(self) -> str | None:
        return self.pick(
            "e000",
            self.pick(None, "lost"),
            *(f"e{self.random.randrange(300):03d}" for _ in range(3)),
        )

    def point(self) -> dict:
        scale = self.pick(0.0625, 0.125, 1, 8)
        lat = self.pick(
            self.pick(None, math.nan, math.inf, 120.0),
            *(scale * self.random.randint(-4, 4) for _ in range(9)),
        )
        return {
            "lat": lat,
            "lon": scale * self.pick(0, 1, -2, 4, self.random.uniform(-4, 4)),
        }

    def patient(self, patient_id: str) -> dict:
        payer_ids = [
            None,
            "unlisted",
            *(payer["payer_id"] for payer in self.fixed["payers"]),
        ]
        default_payer_id = self.pick(*payer_ids)
        residence = self.pick(*self.fixed["places"])
        flags = "smoker veteran pregnant blindness end_stage_renal_disease blood_pressure_controlled diabetes".split()

        def make_plan():
            payer_id = self.pick(
                default_payer_id, default_payer_id, self.pick(*payer_ids)
            )
            return {
                "start_ts": self.pick(None, *(self.time(),) * 9),
                "payer_id": payer_id,
                "secondary_payer_id": self.pick(None, self.pick(*payer_ids)),
            }

        def make_site_record():
            return {
                "site": self.pick(None, "north", "north", "south"),
                "record_id": self.pick(None, *map(str, range(25))),
                "dob_year": self.pick(
                    None, "1899", "1900", "2024", "2024", "84", "２０２４"
                ),
                "dob_month": self.pick("2", "02", "12", "13", " 1"),
                "dob_day": self.pick("29", "1", "0", "031", "1\n"),
                "city": self.pick(
                    None, residence["city"].upper(), f"{residence['city']} ", "Nowhere"
                ),
            }

        return self.point() | {
            "patient_id": patient_id,
            "birth_date": self.pick(
                date(1961, 1, 1),
                date(1961, 1, 2),
                date(1940, 2, 29),
                date(2006, 1, 1),
                date(2023, 1, 31),
                date(2024, 1, 1),
                date(2025, 11, 30),
                date(1981, 1, 1),
            ),
            "death_date": self.pick(
                None, None, None, self.time().date(), date(2026, 1, 2)
            ),
            "first_name": self.pick(*_TEXTS),
            "gender": self.pick("M", "F"),
            "race": self.pick(None, "native", "Native", "ASIAN", "asian ", "white"),
            "street": self.pick(*_TEXTS),
            "city": self.pick(
                None, residence["city"], residence["city"].removesuffix(" Town")
            ),
            "province": self.pick(None, *(residence["province"],) * 6),
            "county": self.pick(None, residence["county"], "Nowhere"),
            "income": self.pick(None, 0, 14630, 14631, 4216, 75000, 75001),
            "education": self.pick(None, math.nan, 0.0, 0.2, 0.6, 0.8),
            "occupation": self.pick(None, math.nan, 0.1, 0.2, 0.4, 1.0),
            "flags": self.several(3, lambda: self.pick(None, *flags)),
            "plans": self.several(7, lambda: self.pick(None, *(make_plan(),) * 9)),
            "site_records": self.several(
                3, lambda: self.pick(None, *(make_site_record(),) * 9)
            ),
        }

    def cost(self) -> Decimal | None:
        return self.pick(
            None, *map(Decimal, ("-5.00", "0.00", "9.99", "133.33", "2500.01"))
        )

    def encounter(self, index: int) -> dict:
        return self.interval() | {
            "encounter_id": f"e{index:03d}",
            "patient_id": self.owner(),
            "organization_id": self.pick(None, "closed", "o00", "o00", "o01", "o02"),
            "clinician_id": self.pick(None, "dr1", "dr2", "o00"),
            "encounter_class": self.pick(
                None,
                "Emergency",
                "emergency",
                "emergency",
                "inpatient",
                "INPATIENT",
                "wellness",
                "outpatient",
            ),
            "code": self.pick("E001", "E002", "308646001", "unlisted"),
            "description": self.pick(*_TEXTS),
            "reason_code": self.pick(None, "C001", "C002"),
            "base_cost": self.cost(),
        }

    def entry(self, entry_id: int) -> dict:
        kind = self.pick(*_CODES, "condition", "condition", "immunization")
        return self.interval() | {
            "entry_id": entry_id,
            "kind": kind,
            "patient_id": self.owner(),
            "encounter_id": self.visit(),
            "code": self.pick(*_CODES[kind]),
            "description": self.pick(*_TEXTS),
            "reason_code": self.pick(None, "C001", "C002"),
            "base_cost": self.cost(),
            "refills": self.pick(None, None, 0, 3),
            "supply_days": self.pick(None, 0, -1, 7),
        }

    def observation(self) -> dict:
        return {
            "patient_id": self.owner(),
            "observed_at": self.time(),
            "encounter_id": self.visit(),
            "category": self.pick(
                None, "laboratory", "laboratory", "Laboratory", "vital-signs"
            ),
            "code": self.pick(*_MEASURES),
            "description": self.pick(*_TEXTS),
            "value_num": self.pick(*_VALUES),
            "value_text": self.pick(*_TEXTS),
            "units": self.pick(None, "mg/dL"),
        }

    def state(self, seq: int) -> dict:
        state_type = self.pick("ConditionOnset", "ConditionEnd", "Symptom", "Simple")
        return self.interval("entered_at", "exited_at") | {
            "patient_id": self.owner(),
            "pathway": self.pick("chest_complaint", "undeclared"),
            "seq": seq - 50,
            "state_name": self.pick("Treatment", "Recovery", "Waiting", "Initial"),
            "state_type": state_type,
            "code": (
                self.pick(None, "pain", "pain relief", "cough")
                if state_type == "Symptom"
                else self.pick(None, "C001", "C002")
            ),
            "severity": self.pick(None, -3, 19, 20, 64),
            "resolved": self.pick(None, False, True),
        }

    def organization(self, index: int) -> dict:
        return self.point() | {
            "organization_id": f"o{index:02d}",
            "org_name": f'Clinic "{index}"',
            "restricted_to": self.pick(None, None, "veteran", "native", "other"),
            "city": self.pick(*_TEXTS),
            "province": self.pick(None, "East", "West"),
            "quality": self.pick(None, -1, 2, 5),
            "services": self.several(
                3, lambda: self.pick(None, "wellness", "emergency")
            ),
        }

    def damage(self, node) -> None:
        """Corrupt a parsed document in place by deleting one field at any depth or changing its type."""
        while node:
            key = self.pick(*(node if isinstance(node, dict) else range(len(node))))
            if isinstance(node[key], (dict, list)) and self.random.random() < 0.7:
                node = node[key]
            elif self.random.random() < 0.2:
                del node[key]
                return
            else:
                node[key] = json.loads(json.dumps(self.pick(*_WRONG_TYPES)))
                return

    def rewritten(self, document, num_mutations: int) -> str:
        for _ in range(num_mutations):
            self.damage(document)
        json_text = json.dumps(document, ensure_ascii=self.pick(True, False))
        malformed = self.pick(
            f"{json_text}]",
            f"{json_text},1",
            f"{json_text[:-1]},}}",
            f"{json_text} {json_text}",
            "NaN",
            "\x0b",
            "[01]",
        )
        return self.pick(
            malformed,
            f"\t{json_text} \r",
            json_text.replace("t", "\\u0074", 1).replace("ion", "\\u0069on"),
            *(json_text,) * 17,
        )

    def ndjson_lines(self) -> list[dict]:
        lines = read_rows(self.sample_dir, "ndjson_lines")
        for line_no, line in enumerate(lines * 3, 1):
            if isinstance(document := parse(line["line_bytes"]), dict):
                if self.random.random() < 0.8:
                    document["id"] = f"copy-{line_no}"
                content = self.rewritten(
                    self.pick(document, document, document, {"raw": document}), 2
                )
                path = f"{line['run_id']}/damaged.{self.pick('txt', *('ndjson',) * 19)}"
                lines.append(
                    line
                    | {
                        "file_path": path,
                        "line_no": line_no,
                        "line_bytes": content.encode(),
                    }
                )
        return lines

    def bundle_files(self) -> list[dict]:
        files = read_rows(self.sample_dir, "bundle_files")
        for index, file in enumerate(files * 12):
            if isinstance(document := parse(file["file_text"]), dict) and document.get(
                "entry"
            ):
                document["entry"] = document["entry"][:2]
                name = f"{self.pick('a b+%20', 'Hospital', 'é', 'z')}{index}.json"
                content = self.rewritten(document, self.pick(0, 2, 6))
                files.append(
                    file
                    | {
                        "file_path": f"{file['run_id']}/{name}",
                        "file_name": name,
                        "file_text": content,
                    }
                )
        return files

    def bus_messages(self) -> list[dict]:
        """Return the sample messages plus corrupted copies and republished events with varied time, patient or facility."""
        messages = read_rows(self.sample_dir, "bus_messages")
        for message_id, message in enumerate(messages * 6, 1_000_000):
            if not isinstance(document := parse(message["body"]), dict):
                continue
            num_mutations = self.pick(0, 0, 1, 2)
            if (text(document, "message", "data") or "").startswith("ey"):
                if isinstance(
                    payload := parse(base64.b64decode(document["message"]["data"])),
                    dict,
                ):
                    document["message"]["data"] = base64.b64encode(
                        self.rewritten(payload, 1).encode()
                    ).decode()
            elif "occurred_at" in document:
                for field in ("occurred_at", "published_at"):
                    timestamp = (
                        NOW
                        - timedelta(hours=self.pick(0, 4, 8, 12, 24, 36, 72))
                        + self.pick(-1, 0, 0, 1) * _TICK
                    )
                    document[field] = timestamp.isoformat()
                for field in (
                    "patient_ref",
                    "encounter_ref",
                    "facility",
                    "correlation_id",
                ):
                    document[field] = self.pick(
                        None, "a", "a", self.pick(*"bcdefgh"), f"only-{message_id}"
                    )
                document["event_id"] = self.pick(
                    document.get("event_id"), "again", str(message_id)
                )
            messages += [
                message
                | {
                    "message_id": message_id,
                    "body": self.rewritten(document, num_mutations),
                },
            ] * self.pick(1, 1, 2)
        self.random.shuffle(messages)
        return messages


def write_edge_case_extract(folder: Path, sample_dir: str, seed: int = 1) -> str:
    """Write the edge-case extract, deriving its lookup tables and JSON from the extract in `sample_dir`."""
    builder = _ExtractBuilder(sample_dir, seed)
    observations = [builder.observation() for _ in range(2500)]
    return write_extract(
        folder,
        **builder.fixed,
        patients=[builder.patient(patient_id) for patient_id in builder.patient_ids],
        encounters=[builder.encounter(index) for index in range(400)],
        clinical_entries=[builder.entry(entry_id) for entry_id in range(900)],
        observations=observations + observations[:2] * 60,
        pathway_states=[builder.state(seq) for seq in range(600)],
        organizations=[builder.organization(index) for index in range(70)],
        ndjson_lines=builder.ndjson_lines(),
        bundle_files=builder.bundle_files(),
        bus_messages=builder.bus_messages(),
    )
