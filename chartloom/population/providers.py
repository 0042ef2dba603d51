"""Patient-to-facility matching and facility utilization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chartloom.functions.clinical import IS_LAB, VISIT_CLASS, has_flag
from chartloom.functions.numbers import uniform
from chartloom.functions.sql import cols, literal, is_in
from chartloom.operators.joins import union_all
from chartloom.operators.spatial import distance, enclosing_radius, with_nearby_sites

# Search radii in degrees.
SEARCH_RADII = (0.125, 0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0)

# Veterans are limited to veterans' facilities for all services except these.
_URGENT_SERVICES = ("emergency", "urgentcare")

_POOL_KEY = "concat_ws('/', service, string(is_veteran), string(is_native)) AS pool"
_RADIUS = f"{enclosing_radius(distance('site'), SEARCH_RADII)} AS radius"


def _find_candidates(
    patients: DataFrame,
    organizations: DataFrame,
    services: Sequence[str],
    whole_ring: bool,
) -> DataFrame:
    """Return one row per patient and service, with the eligible facilities in `nearby`.

    Patients eligible for the same facilities share a pool, so eligibility becomes a join key.
    """
    explode_services_expr = f"explode({literal(list(services))}) AS service"
    patient_services = patients.selectExpr(
        "patient_id",
        "lat",
        "lon",
        f"{has_flag('veteran')} AS is_veteran",
        "race <=> 'native' AS is_native",
        explode_services_expr,
    )
    is_eligible = f"""CASE WHEN restricted_to = 'veteran' THEN is_veteran
        WHEN is_veteran AND NOT {is_in("service", _URGENT_SERVICES)} THEN false
        WHEN restricted_to = 'native' THEN is_native ELSE true END"""
    sites = (
        organizations.selectExpr("*", explode_services_expr)
        .where("array_contains(services, service)")
        .selectExpr("*", "explode(array(false, true)) AS is_veteran")
        .selectExpr("*", "explode(array(false, true)) AS is_native")
        .where(is_eligible)
        .selectExpr(
            _POOL_KEY,
            "organization_id",
            "lat",
            "lon",
            "coalesce(quality, 0) AS quality",
        )
    )
    return with_nearby_sites(
        patient_services.selectExpr("*", _POOL_KEY), sites, SEARCH_RADII, whole_ring
    )


def _min_nearby_by(*sort_fields: str) -> str:
    """Return SQL for the first in-range facility as a struct, ordering by `sort_fields`, then distance and ID."""
    struct_fields = ", ".join(
        [
            *sort_fields,
            f"{distance('site')} AS distance",
            "site.organization_id AS organization_id",
        ]
    )
    sites_in_range = (
        f"filter(nearby, site -> {distance('site')} <= {literal(SEARCH_RADII[-1])})"
    )
    return f"array_min(transform({sites_in_range}, site -> struct({struct_fields})))"


def find_nearest_providers(
    patients: DataFrame, organizations: DataFrame, services: Sequence[str]
) -> DataFrame:
    """Find the nearest eligible facility for each patient and service, if one is in range."""
    return (
        _find_candidates(patients, organizations, services, whole_ring=False)
        .select("patient_id", "service", *cols(choice=_min_nearby_by()))
        .select("patient_id", "service", "choice.organization_id", "choice.distance")
    )


def find_best_providers(
    patients: DataFrame, organizations: DataFrame, service: str
) -> DataFrame:
    """Find each patient's highest-rated facility within the smallest non-empty search radius."""
    choice_expr = _min_nearby_by(_RADIUS, "-bigint(site.quality) AS demerit")
    return (
        _find_candidates(patients, organizations, [service], whole_ring=True)
        .select("patient_id", *cols(choice=choice_expr))
        .selectExpr(
            "patient_id",
            "choice.radius",
            "choice.organization_id",
            "int(-choice.demerit) AS quality",
            "choice.distance",
        )
    )


def sample_providers(
    patients: DataFrame, organizations: DataFrame, service: str, seed: int
) -> DataFrame:
    """Uniformly sample one facility per patient within the smallest non-empty search radius."""
    choice_expr = _min_nearby_by(
        _RADIUS, f"{uniform(seed, 'patient_id', 'site.organization_id')} AS lot"
    )
    return (
        _find_candidates(patients, organizations, [service], whole_ring=True)
        .select("patient_id", *cols(choice=choice_expr))
        .select(
            "patient_id", "choice.radius", "choice.organization_id", "choice.distance"
        )
    )


def compute_utilization(
    encounters: DataFrame,
    entries: DataFrame,
    observations: DataFrame,
    organizations: DataFrame,
) -> DataFrame:
    """Aggregate utilization and revenue per known organization and year. All-year totals have a null year."""
    activities = union_all(
        [
            entries.where("kind IN ('procedure', 'medication', 'immunization')").select(
                "encounter_id", "kind", "base_cost"
            ),
            observations.where(IS_LAB).selectExpr("encounter_id", "'lab' AS kind"),
        ]
    )
    kind_by_metric = {
        "procedures": "procedure",
        "prescriptions": "medication",
        "labs": "lab",
    }
    encounter_totals = activities.groupBy("encounter_id").agg(
        *cols(
            **{
                name: f"count_if(kind = '{kind}')"
                for name, kind in kind_by_metric.items()
            },
            charges="sum(base_cost) FILTER (WHERE kind != 'medication')",
        )
    )
    return (
        encounters.join(organizations, "organization_id", "left_semi")
        .join(encounter_totals, "encounter_id", "left")
        .selectExpr("*", "year(start_ts) AS year")
        .groupingSets(
            [["organization_id", "year"], ["organization_id"]],
            "organization_id",
            "year",
        )
        .agg(
            *cols(
                encounters="count(*)",
                **{
                    name: f"count_if({VISIT_CLASS} = '{name}')"
                    for name in ("emergency", "inpatient", "wellness")
                },
                clinicians="count(DISTINCT clinician_id)",
                **{name: f"coalesce(sum({name}), 0)" for name in kind_by_metric},
                revenue="cast(sum(coalesce(base_cost, 0) + coalesce(charges, 0)) AS decimal(28, 2))",
            )
        )
    )
