"""Each analytic query against its expected-result SQL, run by DuckDB over the same tables."""

import pytest

from lakeload.plans import (
    addresses,
    bridge,
    constituents,
    duplicates,
    emails,
    households,
    joinable,
    mask_audits,
    nightly,
    profiling,
    prospects,
    reconcile,
    reidentification,
    repair,
)
from tests.conftest import odd_dir, sf_dir
from tests.helpers import assert_same_rows, duck

CASES = {
    "constituent_preferred_address": (bridge.constituent_preferred_address, bridge.CONSTITUENT_PREFERRED_ADDRESS_SQL),
    "bridge_orphan_links": (bridge.bridge_orphan_links, bridge.BRIDGE_ORPHAN_LINKS_SQL),
    "preferred_address_conflicts": (bridge.preferred_address_conflicts, bridge.PREFERRED_ADDRESS_CONFLICTS_SQL),
    "constituents_per_country": (bridge.constituents_per_country, bridge.CONSTITUENTS_PER_COUNTRY_SQL),
    "top_constituent_cities": (bridge.top_constituent_cities, bridge.TOP_CONSTITUENT_CITIES_SQL),
    "addresses_per_constituent": (bridge.addresses_per_constituent, bridge.ADDRESSES_PER_CONSTITUENT_SQL),
    "bridge_repeated_links": (bridge.bridge_repeated_links, bridge.BRIDGE_REPEATED_LINKS_SQL),
    "constituents_without_address": (bridge.constituents_without_address, bridge.CONSTITUENTS_WITHOUT_ADDRESS_SQL),
    "busiest_constituents": (bridge.busiest_constituents, bridge.BUSIEST_CONSTITUENTS_SQL),
    "bridge_link_status_profile": (bridge.bridge_link_status_profile, bridge.BRIDGE_LINK_STATUS_PROFILE_SQL),
    "email_hygiene_profile": (emails.email_hygiene_profile, emails.EMAIL_HYGIENE_PROFILE_SQL),
    "shared_address_components": (households.shared_address_components, households.SHARED_ADDRESS_COMPONENTS_SQL),
    "email_identity_components": (households.email_identity_components, households.EMAIL_IDENTITY_COMPONENTS_SQL),
    "household_mailing_list": (households.household_mailing_list, households.HOUSEHOLD_MAILING_LIST_SQL),
    "duplicate_addresses": (addresses.duplicate_addresses, addresses.DUPLICATE_ADDRESSES_SQL),
    "country_code_description_pairs": (
        addresses.country_code_description_pairs,
        addresses.COUNTRY_CODE_DESCRIPTION_PAIRS_SQL,
    ),
    "postal_code_shape_profile": (addresses.postal_code_shape_profile, addresses.POSTAL_CODE_SHAPE_PROFILE_SQL),
    "email_shared_addresses": (emails.email_shared_addresses, emails.EMAIL_SHARED_ADDRESSES_SQL),
    "email_domain_profile": (emails.email_domain_profile, emails.EMAIL_DOMAIN_PROFILE_SQL),
    "email_segment_status_counts": (emails.email_segment_status_counts, emails.EMAIL_SEGMENT_STATUS_COUNTS_SQL),
    "constituent_natural_key_check": (
        constituents.constituent_natural_key_check,
        constituents.CONSTITUENT_NATURAL_KEY_CHECK_SQL,
    ),
    "demographic_coverage": (constituents.demographic_coverage, constituents.DEMOGRAPHIC_COVERAGE_SQL),
    "records_per_source_system": (constituents.records_per_source_system, constituents.RECORDS_PER_SOURCE_SYSTEM_SQL),
    "constituent_360_summary": (constituents.constituent_360_summary, constituents.CONSTITUENT_360_SUMMARY_SQL),
    "prospect_demographic_repeats": (prospects.prospect_demographic_repeats, prospects.PROSPECT_DEMOGRAPHIC_REPEATS_SQL),
    "prospect_email_links": (prospects.prospect_email_links, prospects.PROSPECT_EMAIL_LINKS_SQL),
    "prospect_duplicate_names": (prospects.prospect_duplicate_names, prospects.PROSPECT_DUPLICATE_NAMES_SQL),
    "prospect_gender_age_profile": (prospects.prospect_gender_age_profile, prospects.PROSPECT_GENDER_AGE_PROFILE_SQL),
    "source_column_profile": (profiling.source_column_profile, profiling.SOURCE_COLUMN_PROFILE_SQL),
    "demographic_value_frequencies": (
        profiling.demographic_value_frequencies,
        profiling.DEMOGRAPHIC_VALUE_FREQUENCIES_SQL,
    ),
    "source_modified_dates": (profiling.source_modified_dates, profiling.SOURCE_MODIFIED_DATES_SQL),
    "split_table_scan": (nightly.split_table_scan, nightly.SPLIT_TABLE_SCAN_SQL),
    "source_schema_preflight": (nightly.source_schema_preflight, nightly.SOURCE_SCHEMA_PREFLIGHT_SQL),
    "mask_type_change_report": (mask_audits.mask_type_change_report, mask_audits.MASK_TYPE_CHANGE_REPORT_SQL),
    "masked_snapshot_leak_audit": (mask_audits.masked_snapshot_leak_audit, mask_audits.MASKED_SNAPSHOT_LEAK_AUDIT_SQL),
    "masked_snapshot_pii_scan": (mask_audits.masked_snapshot_pii_scan, mask_audits.MASKED_SNAPSHOT_PII_SCAN_SQL),
    "masked_clear_snapshot_agreement": (
        mask_audits.masked_clear_snapshot_agreement,
        mask_audits.MASKED_CLEAR_SNAPSHOT_AGREEMENT_SQL,
    ),
    "email_campaign_list": (emails.email_campaign_list, emails.EMAIL_CAMPAIGN_LIST_SQL),
    "bridge_repair_load": (repair.bridge_repair_load, repair.BRIDGE_REPAIR_LOAD_SQL),
    "constituent_duplicate_candidates": (
        duplicates.constituent_duplicate_candidates,
        duplicates.CONSTITUENT_DUPLICATE_CANDIDATES_SQL,
    ),
    "masked_demographic_reidentification": (
        reidentification.masked_demographic_reidentification,
        reidentification.MASKED_DEMOGRAPHIC_REIDENTIFICATION_SQL,
    ),
    "joinable_masked_load": (joinable.joinable_masked_load, joinable.JOINABLE_MASKED_LOAD_SQL),
    "load_reconciliation": (reconcile.load_reconciliation, reconcile.LOAD_RECONCILIATION_SQL),
    "warehouse_full_load_masked": (nightly.warehouse_full_load_masked, nightly.WAREHOUSE_JOB_SUMMARY_SQL),
    "prospect_full_load_clear": (nightly.prospect_full_load_clear, nightly.PROSPECT_JOB_SUMMARY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_expected_sql(spark, name, folder):
    path = odd_dir() if folder == "odd" else sf_dir(folder)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, path), duck(path), sql)


def test_queries_match_at_larger_scale(spark):
    path = sf_dir("sf0.01")
    con = duck(path)
    for name in ("constituent_preferred_address", "constituent_360_summary", "bridge_repeated_links"):
        fn, sql = CASES[name]
        assert_same_rows(fn(spark, path), con, sql)
