"""Pure-Python reference implementations of the jobs that read current FHIR resources."""

import re
from datetime import date
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

from tests.support.plain_json import (
    get_path,
    bare_id,
    code,
    read_current_resources,
    display,
    get_decimal,
    first,
    group_by,
    instant,
    items,
    number,
    text,
)


def _filter_by_type(resources: dict, *resource_types: str) -> list[dict]:
    return [
        resource
        for (resource_type, _), resource in resources.items()
        if resource_type in resource_types
    ]


def _flatten_concept(concept) -> dict:
    return {"code": code(concept), "description": display(concept)}


def _extract_foreign_keys(resource, patient_field: str = "subject") -> dict:
    return {
        "patient_id": bare_id(resource, patient_field),
        "encounter_id": bare_id(resource, "encounter"),
    }


def _get_date(resource, field: str) -> date | None:
    return instant(resource, field) and instant(resource, field).date()


def _find_extension(element, url_suffix: str, child_url: str):
    parent = first(
        items(element, "extension"),
        lambda extension: (text(extension, "url") or "").endswith(url_suffix),
    )
    return first(
        items(parent, "extension"),
        lambda extension: text(extension, "url") == child_url,
    )


def flatten_patients(folder):
    for patient in _filter_by_type(read_current_resources(folder), "Patient"):
        address = (
            patient["address"]
            if isinstance(patient.get("address"), dict)
            else get_path(patient, "address", 0)
        )
        identifiers = {
            code(item, "type"): text(item, "value")
            for item in reversed(items(patient, "identifier"))
        }
        birth_date = text(patient, "birthDate") or ""
        yield {
            "patient_id": patient["id"],
            "birth_date": (
                _get_date({"at": f"{birth_date}T00:00:00Z"}, "at")
                if re.fullmatch(r"[\d-]{10}", birth_date)
                else None
            ),
            "death_date": _get_date(patient, "deceasedDateTime"),
            "ssn": identifiers.get("SS"),
            "drivers": identifiers.get("DL"),
            "passport": identifiers.get("PPN"),
            "first_name": text(patient, "name", 0, "given", 0),
            "last_name": text(patient, "name", 0, "family"),
            "maiden": text(
                first(
                    items(patient, "name"), lambda name: text(name, "use") == "maiden"
                ),
                "family",
            ),
            "gender": {"male": "M", "female": "F"}.get(text(patient, "gender")),
            "marital": code(patient, "maritalStatus"),
            "race": text(
                _find_extension(patient, "us-core-race", "text"), "valueString"
            ),
            "ethnicity": text(
                _find_extension(patient, "us-core-ethnicity", "text"), "valueString"
            ),
            "street": text(address, "line", 0),
            "city": text(address, "city"),
            "state": text(address, "state"),
            "postal_code": text(address, "postalCode"),
            "lat": number(
                _find_extension(address, "geolocation", "latitude"), "valueDecimal"
            ),
            "lon": number(
                _find_extension(address, "geolocation", "longitude"), "valueDecimal"
            ),
        }


def flatten_encounters(folder):
    classes = {"amb": "ambulatory", "emer": "emergency", "imp": "inpatient"}
    for encounter in _filter_by_type(read_current_resources(folder), "Encounter"):
        yield _flatten_concept(get_path(encounter, "type", 0)) | {
            "encounter_id": encounter["id"],
            "patient_id": bare_id(encounter, "subject"),
            "start_ts": instant(encounter, "period", "start"),
            "stop_ts": instant(encounter, "period", "end"),
            "organization_id": bare_id(encounter, "serviceProvider"),
            "clinician_id": bare_id(encounter, "participant", 0, "individual"),
            "encounter_class": classes.get(
                (text(encounter, "class", "code") or "").lower()
            ),
            "reason_code": code(encounter, "reasonCode", 0),
        }


def _flatten_value(element) -> dict | None:
    if (quantity := get_decimal(element, "valueQuantity", "value")) is not None:
        display_value = str(quantity.quantize(Decimal("0.1"), ROUND_HALF_UP) + 0)
        return {
            "value": display_value,
            "value_num": float(quantity),
            "units": text(element, "valueQuantity", "unit"),
            "value_type": "numeric",
        }
    display_value = first(
        [display(element, "valueCodeableConcept"), text(element, "valueString")],
        lambda value: value is not None,
    )
    return (
        None
        if display_value is None
        else {
            "value": display_value,
            "value_num": None,
            "units": None,
            "value_type": "text",
        }
    )


def flatten_observations(folder):
    for observation in _filter_by_type(read_current_resources(folder), "Observation"):
        for component_no, element in (
            [(0, observation)]
            if _flatten_value(observation)
            else enumerate(items(observation, "component"), 1)
        ):
            if _flatten_value(element):
                yield _flatten_value(element) | _flatten_concept(
                    get_path(element, "code")
                ) | _extract_foreign_keys(observation) | {
                    "observation_id": observation["id"],
                    "component_no": component_no,
                    "observed_at": instant(observation, "effectiveDateTime"),
                    "category": code(observation, "category", 0),
                }


def flatten_interval_entries(folder):
    resources = read_current_resources(folder)
    for entry in _filter_by_type(resources, "Condition", "Procedure", "CarePlan"):
        clinical_category = first(
            items(entry, "category"),
            lambda category: text(category, "coding", 0, "system")
            == "http://codes.example/clinical",
        )
        start, stop, concept, reason_id = {
            "Condition": (
                instant(entry, "onsetDateTime"),
                instant(entry, "abatementDateTime"),
                entry.get("code"),
                None,
            ),
            "Procedure": (
                instant(entry, "performedDateTime")
                or instant(entry, "performedPeriod", "start"),
                instant(entry, "performedPeriod", "end"),
                entry.get("code"),
                bare_id(entry, "reasonReference", 0),
            ),
            "CarePlan": (
                instant(entry, "period", "start"),
                instant(entry, "period", "end"),
                clinical_category,
                bare_id(entry, "addresses", 0),
            ),
        }[entry["resourceType"]]
        yield _flatten_concept(concept) | _extract_foreign_keys(entry) | {
            "resource_type": entry["resourceType"],
            "resource_id": entry["id"],
            "start_ts": start,
            "stop_ts": stop,
            "reason_code": code(resources.get(("Condition", reason_id)), "code"),
        }


def flatten_point_entries(folder):
    concept_paths = {
        "Immunization": ["vaccineCode"],
        "Device": ["type"],
        "SupplyDelivery": ["suppliedItem", "itemCodeableConcept"],
    }
    for entry in _filter_by_type(read_current_resources(folder), *concept_paths):
        quantity = number(entry, "suppliedItem", "quantity", "value")
        yield _flatten_concept(
            get_path(entry, *concept_paths[entry["resourceType"]])
        ) | _extract_foreign_keys(entry, "patient") | {
            "resource_type": entry["resourceType"],
            "resource_id": entry["id"],
            "occurred_at": instant(entry, "occurrenceDateTime"),
            "udi": text(entry, "udiCarrier", 0, "carrierHRF"),
            "quantity": (
                int(quantity)
                if quantity is not None and quantity.is_integer()
                else None
            ),
        }


def flatten_allergies(folder):
    severity_ranks = {"severe": 3, "moderate": 2, "mild": 1}
    for allergy in _filter_by_type(
        read_current_resources(folder), "AllergyIntolerance"
    ):
        reactions = sorted(
            items(allergy, "reaction"),
            key=lambda reaction: -severity_ranks.get(text(reaction, "severity"), 0),
        )
        yield _flatten_concept(allergy.get("code")) | {
            "allergy_id": allergy["id"],
            "patient_id": bare_id(allergy, "patient"),
            "start_date": _get_date(allergy, "recordedDate"),
            "code_system": text(allergy, "code", "coding", 0, "system"),
            "allergy_type": text(allergy, "type"),
            "category": text(allergy, "category", 0),
            "reaction1": code(reactions, 0, "manifestation", 0),
            "severity1": text(reactions, 0, "severity"),
            "reaction2": code(reactions, 1, "manifestation", 0),
            "severity2": text(reactions, 1, "severity"),
        }


def flatten_medications(folder):
    resources = read_current_resources(folder)
    for request in _filter_by_type(resources, "MedicationRequest"):
        medication_concept = request.get("medicationCodeableConcept")
        if code(medication_concept) is None:
            medication_concept = get_path(
                resources.get(("Medication", bare_id(request, "medicationReference"))),
                "code",
            )
        yield _flatten_concept(medication_concept) | _extract_foreign_keys(request) | {
            "request_id": request["id"],
            "start_ts": instant(request, "authoredOn"),
            "status": text(request, "status"),
            "reason_code": code(
                resources.get(("Condition", bare_id(request, "reasonReference", 0))),
                "code",
            ),
        }


def flatten_imaging(folder):
    for study in _filter_by_type(read_current_resources(folder), "ImagingStudy"):
        for series_no, series in enumerate(items(study, "series"), 1):
            for instance_no, instance in enumerate(items(series, "instance"), 1):
                yield _extract_foreign_keys(study) | {
                    "study_id": study["id"],
                    "series_no": series_no,
                    "instance_no": instance_no,
                    "started_at": instant(study, "started"),
                    "procedure_code": code(study, "procedureCode", 0),
                    "series_uid": text(series, "uid"),
                    "bodysite_code": text(series, "bodySite", "code"),
                    "modality_code": text(series, "modality", "code"),
                    "instance_uid": text(instance, "uid"),
                    "sop_code": text(instance, "sopClass", "code"),
                }


def flatten_claim_items(folder):
    for claim in _filter_by_type(read_current_resources(folder), "Claim"):
        for item_no, item in enumerate(items(claim, "item"), 1):
            net = get_decimal(item, "net", "value")
            yield _flatten_concept(get_path(item, "productOrService")) | {
                "claim_id": claim["id"],
                "item_no": item_no,
                "patient_id": bare_id(claim, "patient"),
                "encounter_id": bare_id(claim, "item", 0, "encounter", 0),
                "created_at": instant(claim, "created"),
                "item_kind": (
                    "encounter"
                    if item_no == 1
                    else "diagnosis" if items(item, "diagnosisSequence") else "service"
                ),
                "net": (
                    None
                    if net is None
                    else net.quantize(Decimal("0.01"), ROUND_DOWN) + 0
                ),
            }


def flatten_lab_panels(folder):
    resources = read_current_resources(folder)
    for report in _filter_by_type(resources, "DiagnosticReport"):
        for member_no, member in enumerate(items(report, "result"), 1):
            observation = resources.get(("Observation", bare_id(member)))
            yield {
                "report_id": report["id"],
                "member_no": member_no,
                "patient_id": bare_id(report, "subject"),
                "reported_at": instant(report, "effectiveDateTime"),
                "panel_code": code(report, "code"),
                "observation_id": bare_id(member),
                "found": observation is not None,
                "code": code(observation, "code"),
                "value_num": number(observation, "valueQuantity", "value"),
                "units": text(observation, "valueQuantity", "unit"),
            }


_FLATTENERS = (
    flatten_patients,
    flatten_encounters,
    flatten_observations,
    flatten_interval_entries,
    flatten_point_entries,
    flatten_allergies,
    flatten_medications,
    flatten_imaging,
    flatten_claim_items,
    flatten_lab_panels,
)


def staging_to_relational(folder):
    known_patient_ids = {row["patient_id"] for row in flatten_patients(folder)}
    for flatten in _FLATTENERS:
        patient_ids = [row["patient_id"] for row in flatten(folder)]
        yield {
            "table_name": flatten.__name__.removeprefix("flatten_"),
            "row_count": len(patient_ids),
            "patients": len(set(patient_ids) - {None}),
            "orphan_rows": sum(
                patient_id not in known_patient_ids for patient_id in patient_ids
            ),
        }


def assemble_bundles(folder):
    resources = read_current_resources(folder)

    def get_patient_id(key):
        return bare_id(
            resources[key],
            "subject" if isinstance(resources[key].get("subject"), dict) else "patient",
        )

    keys_by_patient = group_by(
        sorted(key for key in resources if key[0] != "Patient"), get_patient_id
    )
    for patient_id in (
        patient["id"] for patient in _filter_by_type(resources, "Patient")
    ):
        entries = [
            ("Patient", patient_id),
            *keys_by_patient.get(patient_id, []),
            ("Provenance", f"provenance-{patient_id}"),
        ]
        for position, (resource_type, resource_id) in enumerate(entries, 1):
            yield {
                "patient_id": patient_id,
                "position": position,
                "resource_type": resource_type,
                "resource_id": resource_id,
                "full_url": f"urn:uuid:{resource_id}",
                "targets": position - 1 if position == len(entries) else None,
            }


JOBS = (*_FLATTENERS, staging_to_relational, assemble_bundles)
