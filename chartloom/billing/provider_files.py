"""Provider files for the payer extract, with provider IDs replaced by 12-digit surrogate keys."""

from pyspark.sql import DataFrame

from chartloom.functions.sql import cols, literal
from chartloom.operators.joins import nullable_lookup_join, union_all
from chartloom.operators.ordered import with_row_number
from chartloom.sources.layout import csv_files
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Commit, Output, TableStore
from chartloom.warehouse.csv_export import cleaned

ORGANIZATION_HEADER = ("Id", "Name", "Address", "City", "State", "ZIP", "Phone", "Type")
ROLE_HEADER = ("Practitioner NPI", "Name", "Organization NPI", "Code", "Specialty")

# Surrogate key offset for each provider kind.
_PROVIDER_NUMBER_OFFSETS = {
    "organization": 100_000_000_000,
    "clinician": 200_000_000_000,
}


def write_provider_extract(
    commit: Commit,
    claim_lines: DataFrame,
    encounters: DataFrame,
    organizations: DataFrame,
) -> None:
    """Overwrite `Organizations`, `PractitionerRoles` and `claim_lines` using the output of `build_payer_extract`.

    Each provider is assigned a unique number in ID order. The `provider_numbers` table maps numbers back to IDs.
    """
    providers = encounters.selectExpr(
        "stack(2, 'organization', organization_id, 'clinician', clinician_id) AS (kind, provider_id)"
    )
    ranked_providers = with_row_number(
        materialize(providers.dropna().distinct()), ["kind"], ["provider_id"], "place"
    )
    offset_expr = "IF(kind = 'organization', {organization}, {clinician})".format(
        **_PROVIDER_NUMBER_OFFSETS
    )
    commit.replace(
        "provider_numbers",
        ranked_providers.selectExpr(
            "kind", "provider_id", f"string({offset_expr} + place) AS number"
        ),
    )
    organization_numbers, clinician_numbers = _split_by_provider_kind(
        commit.written("provider_numbers")
    )

    referenced_orgs = organizations.join(organization_numbers, "organization_id")
    org_exprs = {
        "Id": "organization_no",
        "Name": cleaned("org_name"),
        "City": cleaned("city"),
    }
    commit.replace(
        "Organizations",
        _build_csv_output(
            referenced_orgs,
            ORGANIZATION_HEADER,
            org_exprs | {"State": cleaned("province")},
        ),
    )

    claim_lines = nullable_lookup_join(
        claim_lines, organization_numbers, "organization_id", "entry_id"
    )
    claim_lines = nullable_lookup_join(
        claim_lines, clinician_numbers, "clinician_id", "entry_id"
    )
    commit.replace(
        "claim_lines", csv_files(claim_lines.drop("organization_id", "clinician_id"))
    )
    provider_pairs = (
        commit.written("claim_lines")
        .select("organization_no", "clinician_no")
        .dropna()
        .distinct()
    )
    role_exprs = {
        "Practitioner NPI": "clinician_no",
        "Organization NPI": "organization_no",
        "Code": "'provider'",
    }
    commit.replace(
        "PractitionerRoles",
        _build_csv_output(
            provider_pairs.join(referenced_orgs, "organization_no", "left_semi"),
            ROLE_HEADER,
            role_exprs,
        ),
    )


def read_provider_extract(store: TableStore) -> DataFrame:
    """Return the union of both provider files, with the original provider IDs joined to their numbers."""

    def read(name: str, **fields: str) -> DataFrame:
        return store.read(name).select(*cols(file_name=literal(name), **fields))

    organization_numbers, clinician_numbers = _split_by_provider_kind(
        store.read("provider_numbers")
    )
    organizations = read(
        "Organizations",
        organization_no="Id",
        org_name="Name",
        city="City",
        province="State",
    )
    roles = read(
        "PractitionerRoles",
        organization_no="`Organization NPI`",
        clinician_no="`Practitioner NPI`",
        role_code="Code",
    )
    combined_df = union_all(
        [organizations, roles.join(clinician_numbers, "clinician_no")]
    )
    joined_df = combined_df.join(organization_numbers, "organization_no")
    id_columns = ("organization_id", "clinician_id", "organization_no", "clinician_no")
    return joined_df.select(
        "file_name", *id_columns, "org_name", "city", "province", "role_code"
    )


def _split_by_provider_kind(provider_numbers: DataFrame) -> list[DataFrame]:
    return [
        provider_numbers.where(provider_numbers.kind == kind).selectExpr(
            f"provider_id AS {kind}_id", f"number AS {kind}_no"
        )
        for kind in _PROVIDER_NUMBER_OFFSETS
    ]


def _build_csv_output(
    df: DataFrame, header: tuple[str, ...], column_exprs: dict[str, str]
) -> Output:
    return csv_files(
        df.select(
            *cols(**{name: column_exprs.get(name, "string(NULL)") for name in header})
        )
    )
