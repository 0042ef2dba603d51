"""Transformations that flatten FHIR resources, one function per relational table.

Each input DataFrame holds the latest resource versions: resource_type, resource_id and the parsed `resource`.
Missing or wrongly typed fields become null, and an unresolved reference never drops a row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chartloom.functions.documents import ITEM, RESOURCE, Fhir
from chartloom.functions.numbers import one_decimal, truncate_to_cents
from chartloom.functions.sql import (
    cols,
    evaluate_once,
    case_when,
    literal,
    is_in,
    recode,
)
from chartloom.ingest.resources import parse_lines
from chartloom.operators.joins import lookup_join, nullable_lookup_join

# Code systems for clinical terms: SNOMED CT and its placeholder in synthetic data.
CLINICAL_SYSTEMS = ("http://snomed.info/sct", "http://codes.example/clinical")

GENDERS = {"male": "M", "female": "F"}
ENCOUNTER_CLASSES = {"AMB": "ambulatory", "EMER": "emergency", "IMP": "inpatient"}

# Maps each output column to its HL7 identifier type code.
_IDENTIFIER_TYPES = {"ssn": "SS", "drivers": "DL", "passport": "PPN"}

_SEVERITY_RANKS = {"severe": 0, "moderate": 1, "mild": 2}

# Exports use these extensions for Device and SupplyDelivery data that has no FHIR R4 field.
ENCOUNTER_EXTENSION = "urn:chartloom:extension:encounter"
OCCURRENCE_EXTENSION = "urn:chartloom:extension:occurrence"

_SUBJECT_AND_ENCOUNTER_FIELDS = {
    "patient_id": RESOURCE.bare_id("subject"),
    "encounter_id": RESOURCE.bare_id("encounter"),
}


def _get_extension(element: Fhir, url_suffix: str) -> Fhir:
    return Fhir(
        element.first(
            "extension", f"endswith({ITEM.text('url')}, {literal(url_suffix)})"
        )
    )


def _get_sub_extension(extension: Fhir, name: str) -> str:
    return extension.first("extension", f"{ITEM.text('url')} = {literal(name)}")


def _case_by_resource_type(**expressions: str) -> str:
    return case_when(
        (f"resource_type = '{resource_type}'", sql)
        for resource_type, sql in expressions.items()
    )


def _with_reason(df: DataFrame, conditions: DataFrame, id_column: str) -> DataFrame:
    """Replace `reason_id` with the code of the referenced Condition."""
    codes_df = conditions.select(
        *cols(reason_id="resource_id", reason_code=RESOURCE.code("code"))
    )
    return nullable_lookup_join(df, codes_df, "reason_id", id_column).drop("reason_id")


def _with_drug(resources: DataFrame, drugs: DataFrame, **fields: str) -> DataFrame:
    """Select `fields` plus the drug, coded inline or in a referenced Medication. The first field must be the row ID."""
    selected_df = resources.select(
        *cols(
            **fields,
            own_code=RESOURCE.code("medicationCodeableConcept"),
            own_display=RESOURCE.display("medicationCodeableConcept"),
            drug_id=RESOURCE.bare_id("medicationReference"),
        )
    )
    drug_lookup_df = drugs.select(
        *cols(
            drug_id="resource_id",
            drug_code=RESOURCE.code("code"),
            drug_display=RESOURCE.display("code"),
        )
    )
    return nullable_lookup_join(
        selected_df, drug_lookup_df, "drug_id", selected_df.columns[0]
    ).select(
        *fields,
        *cols(
            code="coalesce(own_code, drug_code)",
            description="IF(own_code IS NULL, drug_display, own_display)",
        ),
    )


def patients(resources: DataFrame) -> DataFrame:
    """Return one wide row per Patient."""
    address = Fhir("address")
    address_df = evaluate_once(
        resources,
        address=f"coalesce({RESOURCE.value('address[0]')}, {RESOURCE.value('address')})",
    )
    extracted_df = address_df.select(
        "*",
        *cols(
            **{
                name: RESOURCE.first("identifier", f"{ITEM.code('type')} = '{code}'")
                for name, code in _IDENTIFIER_TYPES.items()
            },
            maiden=RESOURCE.first("name", f"{ITEM.text('use')} = 'maiden'"),
            race=_get_sub_extension(_get_extension(RESOURCE, "us-core-race"), "text"),
            ethnicity=_get_sub_extension(
                _get_extension(RESOURCE, "us-core-ethnicity"), "text"
            ),
            lat=_get_sub_extension(_get_extension(address, "geolocation"), "latitude"),
            lon=_get_sub_extension(_get_extension(address, "geolocation"), "longitude"),
        ),
    )
    return extracted_df.select(
        *cols(
            patient_id="resource_id",
            birth_date=RESOURCE.date("birthDate"),
            death_date=f"date({RESOURCE.instant('deceasedDateTime')})",
            **{name: Fhir(name).text("value") for name in _IDENTIFIER_TYPES},
            first_name=RESOURCE.text("name[0].given[0]"),
            last_name=RESOURCE.text("name[0].family"),
            maiden=Fhir("maiden").text("family"),
            gender=recode(RESOURCE.text("gender"), GENDERS),
            marital=RESOURCE.code("maritalStatus"),
            race=Fhir("race").text("valueString"),
            ethnicity=Fhir("ethnicity").text("valueString"),
            street=address.text("line[0]"),
            city=address.text("city"),
            state=address.text("state"),
            postal_code=address.text("postalCode"),
            lat=Fhir("lat").number("valueDecimal"),
            lon=Fhir("lon").number("valueDecimal"),
        )
    )


def encounters(resources: DataFrame) -> DataFrame:
    """Return one row per Encounter, regardless of status."""
    return resources.select(
        *cols(
            encounter_id="resource_id",
            patient_id=RESOURCE.bare_id("subject"),
            start_ts=RESOURCE.instant("period.start"),
            stop_ts=RESOURCE.instant("period.end"),
            organization_id=RESOURCE.bare_id("serviceProvider"),
            clinician_id=RESOURCE.bare_id("participant[0].individual"),
            encounter_class=recode(
                f"upper({RESOURCE.text('class.code')})", ENCOUNTER_CLASSES
            ),
            code=RESOURCE.code("type[0]"),
            description=RESOURCE.display("type[0]"),
            reason_code=RESOURCE.code("reasonCode[0]"),
        )
    )


def observations(resources: DataFrame) -> DataFrame:
    """Return one row per Observation value: the top-level value as component 0, or else each component's value."""

    def get_number(element: Fhir) -> str:
        return element.number("valueQuantity.value", "string")

    def get_text(element: Fhir) -> str:
        return f"coalesce({element.display('valueCodeableConcept')}, {element.text('valueString')})"

    element = Fhir("holder")
    components = f"IF(coalesce({get_number(RESOURCE)}, {get_text(RESOURCE)}) IS NULL, {RESOURCE.items('component')}, NULL)"
    observation_fields = {
        "patient_id": RESOURCE.bare_id("subject"),
        "encounter_id": RESOURCE.bare_id("encounter"),
        "observed_at": RESOURCE.instant("effectiveDateTime"),
        "category": RESOURCE.code("category[0]"),
    }
    return (
        resources.select(
            *cols(
                observation_id="resource_id",
                **observation_fields,
                holders=f"concat(array(resource), coalesce({components}, array()))",
            )
        )
        .selectExpr("*", "posexplode(holders) AS (component_no, holder)")
        .select("*", *cols(number=get_number(element), text=get_text(element)))
        .where("number IS NOT NULL OR text IS NOT NULL")
        .select(
            "observation_id",
            "component_no",
            *observation_fields,
            *cols(
                code=element.code("code"),
                description=element.display("code"),
                value=f"IF(number IS NULL, text, {one_decimal('number')})",
                value_num="double(number)",
                units=f"IF(number IS NULL, NULL, {element.text('valueQuantity.unit')})",
                value_type="IF(number IS NULL, 'text', 'numeric')",
            ),
        )
    )


def interval_entries(resources: DataFrame, conditions: DataFrame) -> DataFrame:
    """Return Conditions, Procedures and CarePlans as coded intervals with their reason codes."""
    clinical_category = RESOURCE.first(
        "category", is_in(ITEM.text("coding[0].system"), CLINICAL_SYSTEMS)
    )
    concept = Fhir("concept")
    performed_at = f"coalesce({RESOURCE.instant('performedDateTime')}, {RESOURCE.instant('performedPeriod.start')})"
    coded_df = evaluate_once(
        resources,
        concept=f"IF(resource_type = 'CarePlan', {clinical_category}, {RESOURCE.value('code')})",
    )
    entries_df = coded_df.select(
        "resource_type",
        "resource_id",
        *cols(
            patient_id=RESOURCE.bare_id("subject"),
            encounter_id=RESOURCE.bare_id("encounter"),
            start_ts=_case_by_resource_type(
                Condition=RESOURCE.instant("onsetDateTime"),
                Procedure=performed_at,
                CarePlan=RESOURCE.instant("period.start"),
            ),
            stop_ts=_case_by_resource_type(
                Condition=RESOURCE.instant("abatementDateTime"),
                Procedure=RESOURCE.instant("performedPeriod.end"),
                CarePlan=RESOURCE.instant("period.end"),
            ),
            code=concept.code(),
            description=concept.display(),
            reason_id=_case_by_resource_type(
                Procedure=RESOURCE.bare_id("reasonReference[0]"),
                CarePlan=RESOURCE.bare_id("addresses[0]"),
            ),
        ),
    )
    return _with_reason(entries_df, conditions, "resource_id")


def point_entries(resources: DataFrame, read_extensions: bool = False) -> DataFrame:
    """Return one coded row per Immunization, Device or SupplyDelivery.

    With `read_extensions`, a missing encounter or timestamp falls back to the extensions written by our exports.
    """
    concept = Fhir("concept")
    encounter_id = RESOURCE.bare_id("encounter")
    occurred_at = RESOURCE.instant("occurrenceDateTime")
    if read_extensions:
        resources = evaluate_once(
            resources,
            visit=_get_extension(RESOURCE, ENCOUNTER_EXTENSION).value(),
            occurrence=_get_extension(RESOURCE, OCCURRENCE_EXTENSION).value(),
        )
        encounter_id = (
            f"coalesce({encounter_id}, {Fhir('visit').bare_id('valueReference')})"
        )
        occurred_at = (
            f"coalesce({occurred_at}, {Fhir('occurrence').instant('valueDateTime')})"
        )
    coded_df = evaluate_once(
        resources,
        concept=_case_by_resource_type(
            Immunization=RESOURCE.value("vaccineCode"),
            Device=RESOURCE.value("type"),
            SupplyDelivery=RESOURCE.value("suppliedItem.itemCodeableConcept"),
        ),
    )
    return coded_df.select(
        "resource_type",
        "resource_id",
        *cols(
            patient_id=RESOURCE.bare_id("patient"),
            encounter_id=encounter_id,
            occurred_at=occurred_at,
            code=concept.code(),
            description=concept.display(),
            udi=RESOURCE.text("udiCarrier[0].carrierHRF"),
            quantity=RESOURCE.whole_number("suppliedItem.quantity.value"),
        ),
    )


def allergies(resources: DataFrame) -> DataFrame:
    """Return one row per AllergyIntolerance with its two most severe reactions, breaking ties by array position."""
    reaction = f"""struct({recode(ITEM.text("severity"), _SEVERITY_RANKS, len(_SEVERITY_RANKS))} AS rank, place,
        {ITEM.code("manifestation[0]")} AS code, {ITEM.text("severity")} AS severity)"""
    sorted_reactions = f"sort_array(transform({RESOURCE.items('reaction')}, (item, place) -> {reaction}))"
    return evaluate_once(resources, reactions=sorted_reactions).select(
        *cols(
            allergy_id="resource_id",
            patient_id=RESOURCE.bare_id("patient"),
            start_date=f"date({RESOURCE.instant('recordedDate')})",
            code=RESOURCE.code("code"),
            code_system=RESOURCE.text("code.coding[0].system"),
            description=RESOURCE.display("code"),
            allergy_type=RESOURCE.text("type"),
            category=RESOURCE.text("category[0]"),
            reaction1="get(reactions, 0).code",
            severity1="get(reactions, 0).severity",
            reaction2="get(reactions, 1).code",
            severity2="get(reactions, 1).severity",
        )
    )


def medications(
    requests: DataFrame, drugs: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Return one row per MedicationRequest. The drug is coded inline or in a referenced Medication."""
    prescriptions_df = _with_drug(
        requests,
        drugs,
        request_id="resource_id",
        **_SUBJECT_AND_ENCOUNTER_FIELDS,
        start_ts=RESOURCE.instant("authoredOn"),
        status=RESOURCE.text("status"),
        reason_id=RESOURCE.bare_id("reasonReference[0]"),
    )
    return _with_reason(prescriptions_df, conditions, "request_id")


def administrations(resources: DataFrame, drugs: DataFrame) -> DataFrame:
    """Return one row per MedicationAdministration, regardless of status."""
    occurred_at = f"coalesce({RESOURCE.instant('effectiveDateTime')}, {RESOURCE.instant('effectivePeriod.start')})"
    return _with_drug(
        resources,
        drugs,
        resource_id="resource_id",
        **_SUBJECT_AND_ENCOUNTER_FIELDS,
        occurred_at=occurred_at,
    )


def orders(resources: DataFrame) -> DataFrame:
    """Return one row per ServiceRequest, regardless of status."""
    fields = cols(
        **_SUBJECT_AND_ENCOUNTER_FIELDS,
        occurred_at=RESOURCE.instant("authoredOn"),
        code=RESOURCE.code("code"),
    )
    return resources.select("resource_id", *fields)


def notes(resources: DataFrame) -> DataFrame:
    """Return one row per DocumentReference, with the full text of its first attachment if it is valid UTF-8."""
    encoded = RESOURCE.text("content[0].attachment.data")
    return evaluate_once(
        resources,
        note_text=f"try_validate_utf8(string(try_to_binary({encoded}, 'base64')))",
    ).select(
        *cols(
            note_id="resource_id",
            patient_id=RESOURCE.bare_id("subject"),
            encounter_id=f"coalesce({RESOURCE.bare_id('context.encounter[0]')}, {RESOURCE.bare_id('encounter')})",
            created_at=RESOURCE.instant("date"),
            status=RESOURCE.text("status"),
            content_type=RESOURCE.text("content[0].attachment.contentType"),
            note_text="note_text",
            text_chars="bigint(length(note_text))",
        )
    )


def imaging(resources: DataFrame) -> DataFrame:
    """Return one row per image in each ImagingStudy."""
    series = Fhir("series")
    instance = Fhir("instance")
    study_fields = {
        "patient_id": RESOURCE.bare_id("subject"),
        "encounter_id": RESOURCE.bare_id("encounter"),
        "started_at": RESOURCE.instant("started"),
        "procedure_code": RESOURCE.code("procedureCode[0]"),
    }
    series_fields = {
        "series_uid": series.text("uid"),
        "bodysite_code": series.text("bodySite.code"),
        "modality_code": series.text("modality.code"),
    }
    return (
        resources.select(
            *cols(
                study_id="resource_id",
                **study_fields,
                all_series=RESOURCE.items("series"),
            )
        )
        .selectExpr("*", "posexplode(all_series) AS (series_index, series)")
        .select("*", *cols(**series_fields, instances=series.items("instance")))
        .selectExpr("*", "posexplode(instances) AS (instance_index, instance)")
        .select(
            "study_id",
            *cols(series_no="series_index + 1", instance_no="instance_index + 1"),
            *study_fields,
            *series_fields,
            *cols(
                instance_uid=instance.text("uid"),
                sop_code=instance.text("sopClass.code"),
            ),
        )
    )


def claim_items(resources: DataFrame, **more: str) -> DataFrame:
    """Return one row per Claim item, plus any claim fields in `more`. The first item represents the encounter."""
    claim_fields = {
        "patient_id": RESOURCE.bare_id("patient"),
        "encounter_id": RESOURCE.bare_id("item[0].encounter[0]"),
        "created_at": RESOURCE.instant("created"),
        **more,
    }
    item_kind = case_when(
        [
            ("item_index = 0", "'encounter'"),
            (ITEM.has("diagnosisSequence[0]"), "'diagnosis'"),
        ],
        "'service'",
    )
    return (
        resources.select(
            *cols(claim_id="resource_id", **claim_fields, items=RESOURCE.items("item"))
        )
        .selectExpr("*", "posexplode(items) AS (item_index, item)")
        .select("*", *cols(amount=ITEM.number("net.value", "decimal(38,22)")))
        .select(
            "claim_id",
            *cols(item_no="item_index + 1"),
            *claim_fields,
            *cols(
                item_kind=item_kind,
                code=ITEM.code("productOrService"),
                description=ITEM.display("productOrService"),
                net=truncate_to_cents("amount"),
            ),
        )
    )


def lab_panels(reports: DataFrame, results: DataFrame, **more: str) -> DataFrame:
    """Return one row per DiagnosticReport result, with any report fields in `more` and the value if it is `found`."""
    report_fields = {
        "patient_id": RESOURCE.bare_id("subject"),
        "reported_at": RESOURCE.instant("effectiveDateTime"),
        "panel_code": RESOURCE.code("code"),
        **more,
    }
    members_df = (
        reports.select(
            *cols(
                report_id="resource_id", **report_fields, items=RESOURCE.items("result")
            )
        )
        .selectExpr("*", "posexplode(items) AS (item_index, item)")
        .select(
            "report_id",
            *cols(member_no="item_index + 1"),
            *report_fields,
            *cols(observation_id=ITEM.bare_id()),
        )
    )
    values_df = results.select(
        *cols(
            observation_id="resource_id",
            found="true",
            code=RESOURCE.code("code"),
            value_num=RESOURCE.number("valueQuantity.value"),
            units=RESOURCE.text("valueQuantity.unit"),
        )
    )
    return lookup_join(members_df, values_df, ["observation_id"]).fillna(
        {"found": False}
    )


@dataclass(frozen=True)
class FlatTableSpec:
    """A table definition: its transform function, the resource types of each input, and its date column."""

    function: Callable[..., DataFrame]
    inputs: Sequence[Sequence[str]]
    dated_by: str | None = None

    @property
    def types(self) -> list[str]:
        return sorted(
            {
                resource_type
                for input_types in self.inputs
                for resource_type in input_types
            }
        )

    def build(self, latest_lines_df: DataFrame, **options: bool) -> DataFrame:
        """Build the table from `get_latest_lines` output covering its `types`. The lines are scanned once per input."""
        return self.of_resources(parse_lines(latest_lines_df), **options)

    def of_resources(self, resources: DataFrame, **options: bool) -> DataFrame:
        """Build the table from `get_latest_resources` output."""
        return self.function(
            *(
                resources.where(is_in("resource_type", input_types))
                for input_types in self.inputs
            ),
            **options,
        )


FLAT_TABLES = {
    "patients": FlatTableSpec(patients, [["Patient"]]),
    "encounters": FlatTableSpec(encounters, [["Encounter"]], "start_ts"),
    "observations": FlatTableSpec(observations, [["Observation"]], "observed_at"),
    "interval_entries": FlatTableSpec(
        interval_entries,
        [["Condition", "Procedure", "CarePlan"], ["Condition"]],
        "start_ts",
    ),
    "point_entries": FlatTableSpec(
        point_entries, [["Immunization", "Device", "SupplyDelivery"]], "occurred_at"
    ),
    "allergies": FlatTableSpec(allergies, [["AllergyIntolerance"]], "start_date"),
    "medications": FlatTableSpec(
        medications, [["MedicationRequest"], ["Medication"], ["Condition"]], "start_ts"
    ),
    "imaging": FlatTableSpec(imaging, [["ImagingStudy"]], "started_at"),
    "claim_items": FlatTableSpec(claim_items, [["Claim"]], "created_at"),
    "lab_panels": FlatTableSpec(
        lab_panels, [["DiagnosticReport"], ["Observation"]], "reported_at"
    ),
}

# Care activity and documentation tables, which are not part of the relational patient record.
ACTIVITY_TABLES = {
    "orders": FlatTableSpec(orders, [["ServiceRequest"]], "occurred_at"),
    "administrations": FlatTableSpec(
        administrations, [["MedicationAdministration"], ["Medication"]], "occurred_at"
    ),
    "notes": FlatTableSpec(notes, [["DocumentReference"]], "created_at"),
}
