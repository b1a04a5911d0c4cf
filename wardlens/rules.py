"""The hospital's data-entry rules, defined as constants so that they can be extended in one place."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Vocabulary:
    """Controlled vocabulary for a field: standard values, accepted aliases, and placeholders treated as missing."""

    standard: tuple[str, ...]
    aliases: Mapping[str, str]
    blanks: tuple[str, ...] = ()


# Data quality flags stored alongside a cleaned value. A null flag means that no issue was recorded.
MISSING = "missing"
UNPARSABLE = "unparsable"
NON_STANDARD = "non-standard"

# Incident categories and their known misspellings.
CATEGORIES = Vocabulary(
    standard=(
        "equipment failure",
        "violence",
        "medication error",
        "fall",
        "wrong patient",
        "documentation error",
        "delay",
        "infection control",
        "near miss",
        "other",
    ),
    aliases={
        "equipmnt fail": "equipment failure",
        "violance": "violence",
        "medicaton eror": "medication error",
        "fal": "fall",
        "wrong pat.": "wrong patient",
        "documantation": "documentation error",
        "dely": "delay",
        "infecton ctrl": "infection control",
        "nearmiss": "near miss",
        "othre": "other",
    },
)

# Severity levels, their abbreviations, and the levels that count as severe.
SEVERITIES = Vocabulary(
    standard=("low", "medium", "high", "critical"),
    aliases={"med": "medium", "h": "high"},
    blanks=("", "??"),
)
SEVERE = ("high", "critical")

# Maps description phrases to inferred categories. If several match, the first one listed takes precedence.
KEY_PHRASES = {
    "wrong dose administered": "medication error",
    "equipment alarm ignored": "equipment failure",
    "aggressive visitor": "violence",
    "patient nearly fell": "fall",
    "delay": "delay",
    "documentation missing": "documentation error",
    "infection control": "infection control",
}

# The phrase that contradicts a severe rating.
NO_HARM_PHRASE = "no harm"

# Placeholders for a missing timestamp or date, and keywords that mark a timestamp as imprecise.
TIME_PLACEHOLDERS = ("", "??", "n/a")
DATE_PLACEHOLDERS = ("", "n/a")
VAGUE_TIME_WORDS = ("yesterday", "around")

# Normalized statuses of a follow-up action, and the raw statuses that map to pending.
DONE = "done"
PENDING = "pending"
UNKNOWN = "unknown"
STATUSES = (DONE, PENDING, UNKNOWN)
PENDING_ALIASES = ("wip", "open")

# Deadline classes of a follow-up action.
ON_TIME = "on_time"
LATE_COMPLETED = "late_completed"
OVERDUE = "overdue"
INDETERMINATE = "indeterminate"
DEADLINE_CLASSES = (ON_TIME, LATE_COMPLETED, OVERDUE, INDETERMINATE)

# A medical record number (MRN) is the patient ID zero-padded to this many digits.
RECORD_NUMBER_WIDTH = 6

# Placeholders treated as missing values in master data.
MASTER_DATA_PLACEHOLDERS = ("", "?", "??", "n/a", "tbc", "unknown", "none given")

# Legal entity suffixes that may follow an insurer's name.
LEGAL_FORMS = ("ag", "gmbh", "inc", "ltd", "plc", "sa")

# Street suffix abbreviations and their expansions. In the data, each abbreviation ends with a period.
STREET_SUFFIXES = {
    "Ave": "Avenue",
    "Cres": "Crescent",
    "Rd": "Road",
    "Sq": "Square",
    "St": "Street",
}

# A day or week is a spike when its count exceeds this percentile.
SPIKE_PERCENTILE = 0.95

# Reporting delay thresholds, in days, above which a report counts as late.
DELAY_LIMITS = (15, 60, 180)

# Export date of the raw tables. The built-in queries evaluate deadlines as of this date by default.
SNAPSHOT_DATE = date(2026, 1, 1)
