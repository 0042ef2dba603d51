"""Clinical codes and row predicates shared across jobs."""

from datetime import datetime

from chartloom.functions.numbers import is_finite
from chartloom.functions.sql import literal

# Observation codes: LOINC for vital signs, local laboratory codes for tests.
PULSE = "8867-4"
BREATHING_RATE = "9279-1"
OXYGEN_SATURATION = "59408-5"
TEMPERATURE = "8310-5"
SYSTOLIC = "8480-6"
DIASTOLIC = "8462-4"
HEIGHT = "8302-2"
WEIGHT = "29463-7"
BMI = "39156-5"
CAUSE_OF_DEATH = "69453-9"
CHOLESTEROL = "L001"
HDL = "L002"
TROPONIN = "L003"
GLUCOSE = ("L006", "L007")

# Encounter code for death certification.
DEATH_CERTIFICATION = "308646001"

# Maps each clinical entry kind to the plural form used in column names.
ENTRY_KINDS = {
    "condition": "conditions",
    "allergy": "allergies",
    "procedure": "procedures",
    "medication": "medications",
    "immunization": "immunizations",
    "careplan": "careplans",
    "imaging": "imaging",
    "device": "devices",
    "supply": "supplies",
}

VISIT_CLASS = "lower(encounter_class)"
IS_EMERGENCY = f"({VISIT_CLASS} = 'emergency')"
IS_INPATIENT = f"({VISIT_CLASS} = 'inpatient')"
IS_CLOSED = "(stop_ts >= start_ts)"
IN_EMERGENCY_SETTING = f"({IS_EMERGENCY} OR contains(lower(description), 'emergency'))"
IN_PRIMARY_CARE = "(contains(lower(description), 'primary') OR contains(lower(description), 'clinic'))"
IS_LAB = "(category = 'laboratory')"
HAS_FINITE_VALUE = is_finite("value_num")


def is_living(as_of: datetime) -> str:
    """Check whether a patient is alive at `as_of`, treating the death date as midnight at the start of that day."""
    return f"(death_date IS NULL OR death_date > {literal(as_of)})"


def is_active(as_of: str) -> str:
    """Check whether an entry has started and not yet stopped at `as_of`."""
    return f"(start_ts <= {as_of} AND (stop_ts IS NULL OR stop_ts > {as_of}))"


def has_flag(flag: str) -> str:
    """Check whether a patient has a flag such as `smoker`. The result is never null."""
    return f"coalesce(array_contains(flags, {literal(flag)}), false)"
