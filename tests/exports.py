"""Helpers for building test exports. All names, numbers and malformed strings are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardlens.sources import tables

ALL_TABLES = (
    *tables.RAW_TABLES,
    tables.INCIDENT_FEED,
    tables.ACTION_FEED,
    tables.INCIDENT_LINES,
)
LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

_EDGE_CASE_TIMES = (
    "| |??| n/a |N/A|\t|soon|Yesterday|around 12am|AROUND 12 pm|around 09am, or around 7pm|yesterday around 13pm"
    "|2024-03-31 02:30|27.10.2024 02:30:59|2024-02-30 10:00|2024-00-10 10:00|10.00.2024 10:00|2024-13-10 10:00"
    "|0000-01-10 10:00|2024-03-30 24:00|2024-03-30 10:60|2024-03-30 10:00:60|2024-03-30 10:00:5|2024-03-30 10:001"
    "|2024-03-30 10:00:05.25+02:00|2024-03-30 10:00 or around then|2024-03-30 10:00\n| 2024-03-30 10:00"
    "|2024-03-30T10:00|２０２４-03-30 10:00|30.03.24 10:00|2024-03-30|0001-01-02 00:00|1582-10-10 12:00"
    "|9999-12-31 23:59:59|2024-12-30 08:00|2025-12-29 08:00|2025-01-01 00:00"
).split("|")
_EDGE_CASE_DATES = (
    "| |n/a|N/A|??|2024|2024-3-4|2024-02-30|2024-00-01|0000-01-01|2024-04-01 |2024-04-01\n|2024-04-01 10:00"
    "|0001-01-01|1582-10-10|9999-12-31|2022-12-30|2022-12-31|2023-01-01|2025-12-31|2026-01-01|2026-01-31"
    "|2026-02-01|2026-03-31|2026-04-01"
).split("|")
_CATEGORIES = (
    "fall| FALL |fal|delay|dely|Wrong Pat.|other|| |fall\t|\xa0fall|falls|dall|sécurité|fa😀l|flood"
).split("|")
_SEVERITIES = (
    "low|LOW|med|medium|H| high |critical|crit|| ?? |n/a|low\n|élevé|hihg|l".split("|")
)
_DESCRIPTIONS = (
    "|-|Documentation missing after a DELAY|wrong  dose administered|Wrong dose administered; No Harm"
    "|no harmful effects|no\nharm|the patient nearly fell\nnear an aggressive visitor|it's 'quoted', NULL|家族に連絡済み"
).split("|") + ["calm night. " * 3000 + "infection control, no harm"]
_CODES = "AB-1|AB-1|ab-1|AB-2|AB-12|A|--||ÄB-1|CD-77".split("|")
_LOCATION_TEXTS = (
    _CODES
    + "AB1|AB-3|BA-1|AB-123|B|CD 7| Lobby |lobby|AB-1 ".split("|")
    + ["far away " * 2000]
)
_BADGES = "EMP-01|emp01|EMP-1|E 02|é02|--||EMP-03".split("|")
_RECORD_KEYS = "|none|2|PN-000002|00000O|0o3|no. 1234567|123456|４|000005".split("|")
_STATUSES = "done|Done|done |open|wip|wip||??".split("|")


def write_export(export_dir: Path, **rows: Sequence[Mapping]) -> str:
    """Write all tables as Parquet from `name=list of dicts` arguments. Omitted columns are null and tables empty."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in table.types.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(list(rows.pop(table.name, ())), schema),
            export_dir / f"{table.name}.parquet",
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(export_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with edge-case values and extreme IDs, skewed towards one hot key or one duplicate group."""
    rng = random.Random(seed)

    def choice_or_null(values):
        return rng.choice([None, *values])

    def make_ids(count):
        edge_case_ids = [
            LOWEST_ID,
            LOWEST_ID + 1,
            -5,
            0,
            1234567,
            2**53 + 1,
            HIGHEST_ID - 1,
            HIGHEST_ID,
        ]
        return [*range(1, count + 1), *edge_case_ids]

    def random_foreign_key(parent_ids):
        return rng.choices(
            [parent_ids[0], rng.choice(parent_ids), None, 999_999], [7, 9, 3, 1]
        )[0]

    def random_raw_timestamp():
        ts = datetime(2024, 3, 29) + timedelta(
            hours=rng.randrange(120), days=rng.choice([0, 0, 28, 400])
        )
        return (
            choice_or_null(_EDGE_CASE_TIMES)
            if rng.random() < 0.4
            else ts.strftime(rng.choice(["%F %R", "%d.%m.%Y %T"]))
        )

    def random_raw_date():
        return (
            choice_or_null(_EDGE_CASE_DATES)
            if rng.random() < 0.6
            else f"2024-04-0{rng.randint(1, 9)}"
        )

    person_ids = make_ids(150)
    patient_ids = make_ids(30)
    staff_ids = make_ids(8)
    location_ids = make_ids(6)
    incident_ids = make_ids(700)
    action_ids = make_ids(400)

    def make_patient(patient_id):
        mrn = str(patient_id).rjust(6, "0")
        mrn_variants = [
            mrn,
            mrn,
            mrn[:-1] + "O",
            "O" + mrn[1:],
            mrn[:-1] + "O\n",
            mrn + " ",
            "000002",
            "",
        ]
        return {
            "patient_id": patient_id,
            "person_id": 2 if patient_id == 1 else random_foreign_key(person_ids),
            "mrn_norm": "000000" if patient_id == 1 else choice_or_null(mrn_variants),
            "insurer_raw": choice_or_null(["Acme Care", "ACME CARE", ""]),
        }

    def make_incident():
        return {
            "reported_ts": random_raw_timestamp(),
            "event_ts": random_raw_timestamp(),
            "patient_id": random_foreign_key(patient_ids),
            "patient_key_raw": choice_or_null(_RECORD_KEYS),
            "location_id": rng.choice(
                [
                    random_foreign_key(location_ids),
                    random_foreign_key(location_ids),
                    None,
                ]
            ),
            "location_raw": choice_or_null(_LOCATION_TEXTS),
            "staff_id": random_foreign_key(staff_ids),
            "reported_by_raw": choice_or_null(_BADGES),
            "category": choice_or_null(_CATEGORIES),
            "severity": choice_or_null(_SEVERITIES),
            "description": choice_or_null(_DESCRIPTIONS),
        }

    def make_action():
        return {
            "incident_id": random_foreign_key(make_ids(720)),
            "assigned_staff_id": random_foreign_key(staff_ids),
            "assigned_to_raw": choice_or_null(_BADGES),
            "due_date": random_raw_date(),
            "completed_on": rng.choice([random_raw_date(), None]),
            "status": choice_or_null(_STATUSES),
        }

    def make_change_feed(key_col, keys, make_record):
        messages = []
        for message_id in make_ids(300):
            changed_at = datetime(2026, 3, 29, 2, 30) + timedelta(
                days=rng.choice([-60, -7, -1, 0, 0, 1, 7, 8])
            )
            received_at = changed_at + timedelta(
                hours=rng.choice([0, 24, 900]), microseconds=rng.randrange(2)
            )
            envelope = {
                "message_id": message_id,
                "received_at": received_at,
                "changed_at": changed_at,
            }
            messages.append(
                {
                    **envelope,
                    "withdrawn": rng.random() < 0.2,
                    key_col: random_foreign_key(keys),
                    **make_record(),
                }
            )
        deliveries = messages + rng.sample(messages, 30) + [messages[3]] * 100
        return rng.sample(deliveries, len(deliveries))

    def make_raw_line():
        incident_id = choice_or_null(
            [
                7,
                7,
                7,
                " +007 ",
                "7\t",
                "7.0",
                "",
                "-",
                2**63,
                LOWEST_ID,
                "0" * 40 + "8",
                *range(10, 30),
            ]
        )
        values = [incident_id, *make_incident().values()]
        text = ",".join(
            "NULL" if value is None else "'" + str(value).replace("'", "''") + "'"
            for value in values
        )
        malformed = [
            text + ",NULL",
            text + "\n",
            " " + text,
            text[:-1],
            text.replace(",", ";"),
            text.lower(),
            "",
        ]
        return (
            choice_or_null(malformed + [text.replace(",NULL,", ",'NULL',")])
            if rng.random() < 0.3
            else text
        )

    duplicate = {
        **make_incident(),
        "event_ts": "2024-03-30 23:00",
        "patient_id": 1,
        "location_id": 1,
        "category": "fall",
    }
    return {
        "core_person": [
            {
                "person_id": person_id,
                "full_name": choice_or_null(
                    [
                        " Ada  Mock ",
                        "ADA MOCK",
                        "Adá Mock",
                        "",
                        " ",
                        *(f"Test {n}" for n in range(25)),
                    ]
                ),
                "dob": choice_or_null(
                    ["1900-01-01", "1900-01-01", "1900-01-01", "01.01.1900", "", " "]
                ),
                "phone": choice_or_null(
                    [
                        "+999 000 000 001",
                        "ext. 12",
                        "00000001",
                        *(f"00000000{n:02}" for n in range(40)),
                    ]
                ),
                "address": choice_or_null(
                    ["1 Mock Cres., Testby", "", "no fixed abode"]
                ),
            }
            for person_id in person_ids
        ],
        "core_patient": [make_patient(patient_id) for patient_id in patient_ids],
        "core_staff": [
            {
                "staff_id": staff_id,
                "staff_key": choice_or_null(_BADGES),
                "department": choice_or_null(["Ward", "ward", "Ward ", "", "Lab"]),
            }
            for staff_id in staff_ids
        ]
        + [{"staff_id": 77, "department": "Archive"}],
        "core_location": [
            {"location_id": location_id, "location_code": choice_or_null(_CODES)}
            for location_id in location_ids
        ],
        "f_incident": [
            {
                "incident_id": incident_id,
                **(duplicate if rng.random() < 0.2 else make_incident()),
            }
            for incident_id in incident_ids
        ],
        "f_action_item": [
            {"action_id": action_id, **make_action()} for action_id in action_ids
        ],
        "incident_feed": make_change_feed("incident_id", make_ids(760), make_incident),
        "action_feed": make_change_feed("action_id", make_ids(460), make_action),
        "incident_lines": [
            {
                "line_id": line_id,
                "file_name": "made-up.txt",
                "line_text": make_raw_line(),
            }
            for line_id in make_ids(200)
        ],
    }
