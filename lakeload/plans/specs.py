"""The catalog: one spec per lake table, and the two nightly jobs.

A spec is data, not code. It names the source table, the columns to keep (or to
drop), the mask policy, the audit labels and the lake folder. The labels are
stored as they are, not derived: downstream consumers filter on these exact
strings, and they follow no single rule.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from types import MappingProxyType

from lakeload.operators.masking import MASKED, MASKED_EMAIL, MASKED_NUMBER
from lakeload.sources.base import SourceTable


@dataclass(frozen=True)
class TableSpec:
    """How one source table becomes one lake table."""

    source: SourceTable
    area: str
    table: str
    job_name: str
    table_name: str
    keep: tuple[str, ...] | None = None
    drop: tuple[str, ...] = ()
    mask: Mapping[str, str] = field(default_factory=lambda: MappingProxyType({}))
    # A numeric key of the source table to split a large read on; it need not be kept.
    split_column: str | None = None

    @property
    def maskable(self) -> bool:
        return bool(self.mask)


@dataclass(frozen=True)
class JobSpec:
    """Tables refreshed together from one source database, in this order."""

    name: str
    tables: tuple[TableSpec, ...]


# Lake areas (top-level folders under the lake root).
WAREHOUSE_AREA = "DATADB"
PROSPECT_AREA = "Prospect"

# JobName audit labels, exactly as the lake's consumers expect them.
WAREHOUSE_SOURCE_JOB = "glue-job-datawarehouse-dim-migration"
WAREHOUSE_DIM_JOB = "datawarehouse-dim-migration"
CONSTITUENT_JOB = "glue-job-dimconstituent-data-migration"
PROSPECT_JOB = "glue-job-prospectdb-data-migration"

# The 21 constituent demographic attributes that are copied, in output order.
DEMOGRAPHIC_COLUMNS = (
    "Age",
    "ChildrenInterestsIndicator",
    "Education",
    "EthnicCode",
    "EthnicGroup",
    "EthnicIq",
    "EthnicIqZip4",
    "GrandChildrenIndicator",
    "HomeToIncomeRatio",
    "HomeToIncomeRatioZip4",
    "IncomeChangeIn12Month",
    "IncomeIqPlus",
    "IncomeIqPlusDisplay",
    "IncomeIqPlusDisplayZip4",
    "IncomeIqPlusRatio",
    "IncomeIqPlusRatioZip4",
    "IncomeIqPlusZip4",
    "LanguageCode",
    "Marital",
    "SpendexEducation",
    "SpendexEducationZip4",
)

# The eight demographic attributes that a masked run hides.
DEMOGRAPHIC_MASKED = (
    "Education",
    "EthnicCode",
    "EthnicGroup",
    "EthnicIqZip4",
    "GrandChildrenIndicator",
    "LanguageCode",
    "Marital",
    "SpendexEducation",
)

# The six prospect demographic columns that are copied, in output order.
PROSPECT_DEMOGRAPHIC_COLUMNS = (
    "IndividualAge",
    "IndividualGender",
    "Individualethnicityidentificationsystemcode",
    "IndividualEthnicityIdentificationSystemV2Code",
    "IndividualAIQ_ID",
    "IndividualInfutorPID",
)


def _policy(pairs: Mapping[str, str]) -> Mapping[str, str]:
    return MappingProxyType(dict(pairs))


SOURCE = TableSpec(
    source=SourceTable("Model.DimSource", "dim_source"),
    area=WAREHOUSE_AREA,
    table="DimSource",
    job_name=WAREHOUSE_SOURCE_JOB,
    table_name="DataWarehouse.DimSource",
    drop=("maxrowversion",),
    split_column="SourceSK",
)

EMAIL = TableSpec(
    source=SourceTable("Model.DimEmailAddress", "dim_email_address"),
    area=WAREHOUSE_AREA,
    table="DimEmailAddress",
    job_name=WAREHOUSE_DIM_JOB,
    table_name="Model.DimEmailAddress",
    mask=_policy({"EmailAddressNK": MASKED, "ProspectID": MASKED, "CEREmailID": MASKED}),
    split_column="EmailAddressSK",
)

DEMOGRAPHIC = TableSpec(
    source=SourceTable("Model.DimConstituentAggDemographic", "dim_constituent_demographic"),
    area=WAREHOUSE_AREA,
    table="DimConstituentAggDemographic",
    job_name=WAREHOUSE_DIM_JOB,
    table_name="Model.DimConstituentAggDemographic",
    keep=DEMOGRAPHIC_COLUMNS,
    mask=_policy({name: MASKED for name in DEMOGRAPHIC_MASKED}),
    split_column="ConstituentSK",
)

ADDRESS = TableSpec(
    source=SourceTable("Model.DimAddress", "dim_address"),
    area=WAREHOUSE_AREA,
    table="DimAddress",
    job_name=WAREHOUSE_DIM_JOB,
    table_name="Model.DimAddress",
    keep=("AddressSK", "CityName", "PostalCode", "PostalCodeExtension", "CountryCode", "CountryDescription"),
    split_column="AddressSK",
)

CONSTITUENT_ADDRESS = TableSpec(
    source=SourceTable("Model.FactConstituentAddress", "fact_constituent_address"),
    area=WAREHOUSE_AREA,
    table="FactConstituentAddress",
    job_name=WAREHOUSE_DIM_JOB,
    table_name="Model.FactConstituentAddress",
    keep=("ConstituentSK", "AddressSK", "ConstituentAddressPreferredIndicator"),
    split_column="ConstituentSK",
)

CONSTITUENT = TableSpec(
    source=SourceTable("Model.DimConstituent", "dim_constituent"),
    area=WAREHOUSE_AREA,
    table="DimConstituent",
    job_name=CONSTITUENT_JOB,
    table_name="Model.DimConstituent",
    keep=("ConstituentSK", "C360ConstituentNK"),
    split_column="ConstituentSK",
)

PROSPECT = TableSpec(
    source=SourceTable("model.DimProspect", "dim_prospect"),
    area=PROSPECT_AREA,
    table="DimProspect",
    job_name=PROSPECT_JOB,
    table_name="Prospect.DimProspect",
    keep=("IndividualFirstName", "IndividualLastName"),
    mask=_policy({"IndividualFirstName": MASKED_EMAIL, "IndividualLastName": MASKED_EMAIL}),
    split_column="ProspectSK",
)

PROSPECT_DEMOGRAPHIC = TableSpec(
    source=SourceTable("model.DimProspectDemographic", "dim_prospect_demographic"),
    area=PROSPECT_AREA,
    table="DimProspectDemographic",
    job_name=PROSPECT_JOB,
    table_name="Prospect.DimProspectDemographic",
    keep=PROSPECT_DEMOGRAPHIC_COLUMNS,
    mask=_policy({"IndividualAge": MASKED_NUMBER, "IndividualGender": MASKED}),
    split_column="ProspectSK",
)

WAREHOUSE = JobSpec("warehouse", (SOURCE, EMAIL, DEMOGRAPHIC, ADDRESS, CONSTITUENT_ADDRESS, CONSTITUENT))
PROSPECTS = JobSpec("prospect", (PROSPECT, PROSPECT_DEMOGRAPHIC))

ALL_TABLES = WAREHOUSE.tables + PROSPECTS.tables
MASKABLE_TABLES = tuple(spec for spec in ALL_TABLES if spec.maskable)
