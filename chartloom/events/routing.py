"""Derive the business topic, patient reference and event time of a changed resource."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from chartloom.functions import clinical
from chartloom.functions.documents import ITEM, RESOURCE, Json
from chartloom.functions.sql import cols, case_when, literal, is_in

CREATE = "CreateResource"
UPDATE = "UpdateResource"

# Code system URIs. Synthetic data uses ".example" instead of ".org".
LOINC_SYSTEMS = ("http://loinc.org", "http://loinc.example")
CATEGORY_SYSTEMS = (
    "http://terminology.hl7.org/codesystem/observation-category",
    "http://hl7.org/fhir/observation-category",
    "http://terminology.hl7.example/codesystem/observation-category",
    "http://hl7.example/fhir/observation-category",
)

# LOINC codes reported by remote patient monitoring.
VITAL_SIGN_CODES = (
    clinical.OXYGEN_SATURATION,
    clinical.PULSE,
    clinical.BREATHING_RATE,
    clinical.TEMPERATURE,
    clinical.SYSTOLIC,
    clinical.DIASTOLIC,
    clinical.HEIGHT,
    clinical.WEIGHT,
    clinical.BMI,
)

# Appointment statuses that emit an event even without a create or update action.
SCHEDULED_STATUSES = (
    "booked",
    "proposed",
    "pending",
    "arrived",
    "checked-in",
    "accepted",
)

# Event-time fields for each resource type, in order of precedence.
TIME_FIELDS = {
    "Observation": ("effectiveDateTime", "issued"),
    "ServiceRequest": ("authoredOn",),
    "MedicationRequest": ("authoredOn",),
    "MedicationAdministration": ("effectiveDateTime", "effectivePeriod.start"),
    "Procedure": ("performedDateTime", "performedPeriod.start"),
    "DocumentReference": ("date",),
    "Appointment": ("start",),
    "Encounter": ("period.start",),
}
ROUTED_TYPES = tuple(TIME_FIELDS)


@dataclass(frozen=True)
class Topics:
    """Message bus topic names."""

    changes: str = "fhir.changes"
    results_final: str = "results.final.v1"
    results_prelim: str = "results.prelim"
    remote_vitals: str = "rpm.observation.created"
    orders: str = "orders.created"
    meds_ordered: str = "meds.ordered"
    meds_administered: str = "meds.administered"
    procedures: str = "procedures.performed"
    notes: str = "notes.created"
    scheduling: str = "scheduling.created"
    triage: str = "ed.triage"
    admit_decision: str = "ed.admit_decision"
    admit: str = "adt.admit"
    transfer: str = "adt.transfer"
    discharge: str = "adt.discharge"
    insights: str = "insights"
    dead_changes: str = "dlq.fhir"
    dead_events: str = "dlq.events"


TOPICS = Topics()


def with_routing_fields(
    resources: DataFrame, vital_codes: tuple[str, ...] = VITAL_SIGN_CODES
) -> DataFrame:
    """Extract the fields needed for routing and envelopes from `resource`, based on `resource_type`."""
    coding = Json("coding")
    system = coding.text("system")
    code = coding.text("code")

    def has_coding(predicate: str) -> str:
        return f"coalesce(exists({RESOURCE.items('code.coding')}, coding -> {predicate}), false)"

    def has_category(category: str) -> str:
        predicate = f"{is_in(f'lower({system})', CATEGORY_SYSTEMS)} AND lower({code}) = '{category}'"
        exists_expr = f"exists({RESOURCE.items('category')}, item -> exists({ITEM.items('coding')}, coding -> {predicate}))"
        return f"coalesce({exists_expr}, false)"

    actor_refs = f"transform({RESOURCE.items('participant')}, item -> {ITEM.text('actor.reference')})"
    first_patient_ref = (
        f"get(filter({actor_refs}, actor -> contains(actor, 'Patient/')), 0)"
    )
    appointment_patient_ref = (
        f"IF(resource_type = 'Appointment', {first_patient_ref}, NULL)"
    )
    event_time = case_when(
        (
            f"resource_type = '{resource_type}'",
            f"coalesce({', '.join(map(RESOURCE.filled_text, paths))})",
        )
        for resource_type, paths in TIME_FIELDS.items()
    )
    return resources.select(
        "*",
        *cols(
            resource_status=f"lower({RESOURCE.text('status')})",
            class_code=f"upper({RESOURCE.text('class.code')})",
            is_lab=has_category("laboratory"),
            is_vital_sign=has_category("vital-signs"),
            is_loinc=has_coding(is_in(f"lower({system})", LOINC_SYSTEMS)),
            known_vital=has_coding(
                f"{is_in(system, LOINC_SYSTEMS)} AND {is_in(code, vital_codes)}"
            ),
            patient_ref=f"coalesce({RESOURCE.text('subject.reference')}, {appointment_patient_ref})",
            stated_time=f"coalesce({event_time}, {RESOURCE.filled_text('meta.lastUpdated')})",
        ),
    )


def build_topic_expr(action_expr: str = "NULL", topics: Topics = TOPICS) -> str:
    """Build SQL that maps a `with_routing_fields` row and change action to a topic, or null if no rule matches."""
    # A LOINC code that is not a known vital sign is treated as a lab result, regardless of category.
    is_lab_result = "(is_lab OR (is_loinc AND NOT known_vital))"
    is_active_inpatient = (
        "class_code = 'IMP' AND resource_status IN ('in-progress', 'arrived')"
    )
    is_scheduled = f"{is_in(action_expr, (CREATE, UPDATE))} OR {is_in('resource_status', SCHEDULED_STATUSES)}"
    rules = [
        (
            "Observation",
            f"{is_lab_result} AND resource_status = 'final'",
            topics.results_final,
        ),
        ("Observation", is_lab_result, topics.results_prelim),
        ("Observation", "known_vital OR is_vital_sign", topics.remote_vitals),
        (
            "Encounter",
            "class_code = 'EMER' AND resource_status = 'arrived'",
            topics.triage,
        ),
        (
            "Encounter",
            f"{is_active_inpatient} AND {action_expr} = '{UPDATE}'",
            topics.transfer,
        ),
        ("Encounter", is_active_inpatient, topics.admit),
        (
            "Encounter",
            "class_code = 'IMP' AND resource_status IN ('finished', 'completed')",
            topics.discharge,
        ),
        ("Appointment", is_scheduled, topics.scheduling),
        ("ServiceRequest", "true", topics.orders),
        ("MedicationRequest", "true", topics.meds_ordered),
        ("MedicationAdministration", "true", topics.meds_administered),
        ("Procedure", "true", topics.procedures),
        ("DocumentReference", "true", topics.notes),
    ]
    return case_when(
        (f"resource_type = '{resource_type}' AND ({predicate})", literal(topic))
        for resource_type, predicate, topic in rules
    )
