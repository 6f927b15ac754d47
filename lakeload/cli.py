"""Command line for the nightly jobs and the analytic queries.

Run a job against the source database::

    spark-submit lakeload/cli.py job warehouse --root s3a://lake --mask true \\
        --jdbc-url "jdbc:sqlserver://host:1433;databaseName=<database>;" \\
        --user loader --password-env LAKE_DB_PASSWORD \\
        --driver com.microsoft.sqlserver.jdbc.SQLServerDriver --pieces 64

or against a folder of Parquet extracts (``--extracts DIR``), and write one
analytic query's result::

    spark-submit lakeload/cli.py query bridge_orphan_links --extracts /data/extracts --out /data/reports/orphans

The password is read from the environment variable the caller names, so it never
appears on the command line.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeload.plans import specs
from lakeload.plans.loads import run_job
from lakeload.sources.base import TableSource
from lakeload.sources.extracts import ParquetExtracts
from lakeload.sources.jdbc import JdbcSource

JOBS = {"warehouse": specs.WAREHOUSE, "prospect": specs.PROSPECTS}


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every query that can be run by name."""
    from lakeload.plans import (
        addresses,
        bridge,
        constituents,
        duplicates,
        emails,
        households,
        joinable,
        mask_audits,
        matching,
        nightly,
        profiling,
        prospects,
        reconcile,
        reidentification,
        repair,
        solicitation,
        steps,
    )

    return {
        "keep_columns": steps.keep_columns,
        "drop_columns": steps.drop_columns,
        "mask_columns": steps.mask_columns,
        "mask_switch": steps.mask_switch,
        "audit_columns": steps.audit_columns,
        "parquet_overwrite_sink": steps.parquet_overwrite_sink,
        "load_source": nightly.load_source,
        "load_email_masked": nightly.load_email_masked,
        "load_email_clear": nightly.load_email_clear,
        "load_demographic_masked": nightly.load_demographic_masked,
        "load_demographic_clear": nightly.load_demographic_clear,
        "load_address": nightly.load_address,
        "load_constituent_address": nightly.load_constituent_address,
        "load_constituent": nightly.load_constituent,
        "load_prospect_masked": nightly.load_prospect_masked,
        "load_prospect_clear": nightly.load_prospect_clear,
        "load_prospect_demographic_masked": nightly.load_prospect_demographic_masked,
        "load_prospect_demographic_clear": nightly.load_prospect_demographic_clear,
        "warehouse_full_load_masked": nightly.warehouse_full_load_masked,
        "warehouse_full_load_clear": nightly.warehouse_full_load_clear,
        "prospect_full_load_masked": nightly.prospect_full_load_masked,
        "prospect_full_load_clear": nightly.prospect_full_load_clear,
        "territory_lookup_load": nightly.territory_lookup_load,
        "split_table_scan": nightly.split_table_scan,
        "source_schema_preflight": nightly.source_schema_preflight,
        "masked_snapshot_leak_audit": mask_audits.masked_snapshot_leak_audit,
        "masked_snapshot_pii_scan": mask_audits.masked_snapshot_pii_scan,
        "mask_type_change_report": mask_audits.mask_type_change_report,
        "masked_clear_snapshot_agreement": mask_audits.masked_clear_snapshot_agreement,
        "constituent_preferred_address": bridge.constituent_preferred_address,
        "bridge_orphan_links": bridge.bridge_orphan_links,
        "preferred_address_conflicts": bridge.preferred_address_conflicts,
        "constituents_per_country": bridge.constituents_per_country,
        "top_constituent_cities": bridge.top_constituent_cities,
        "addresses_per_constituent": bridge.addresses_per_constituent,
        "bridge_repeated_links": bridge.bridge_repeated_links,
        "constituents_without_address": bridge.constituents_without_address,
        "busiest_constituents": bridge.busiest_constituents,
        "bridge_link_status_profile": bridge.bridge_link_status_profile,
        "shared_address_components": households.shared_address_components,
        "email_identity_components": households.email_identity_components,
        "household_mailing_list": households.household_mailing_list,
        "duplicate_addresses": addresses.duplicate_addresses,
        "country_code_description_pairs": addresses.country_code_description_pairs,
        "postal_code_shape_profile": addresses.postal_code_shape_profile,
        "email_shared_addresses": emails.email_shared_addresses,
        "email_domain_profile": emails.email_domain_profile,
        "email_segment_status_counts": emails.email_segment_status_counts,
        "email_hygiene_profile": emails.email_hygiene_profile,
        "constituent_natural_key_check": constituents.constituent_natural_key_check,
        "demographic_coverage": constituents.demographic_coverage,
        "records_per_source_system": constituents.records_per_source_system,
        "constituent_360_summary": constituents.constituent_360_summary,
        "prospect_demographic_repeats": prospects.prospect_demographic_repeats,
        "prospect_email_links": prospects.prospect_email_links,
        "prospect_duplicate_names": prospects.prospect_duplicate_names,
        "prospect_gender_age_profile": prospects.prospect_gender_age_profile,
        "prospect_constituent_match": matching.prospect_constituent_match,
        "source_column_profile": profiling.source_column_profile,
        "approx_column_cardinality": profiling.approx_column_cardinality,
        "demographic_quantiles": profiling.demographic_quantiles,
        "demographic_value_frequencies": profiling.demographic_value_frequencies,
        "source_modified_dates": profiling.source_modified_dates,
        "load_reconciliation": reconcile.load_reconciliation,
        "email_campaign_list": emails.email_campaign_list,
        "bridge_repair_load": repair.bridge_repair_load,
        "constituent_duplicate_candidates": duplicates.constituent_duplicate_candidates,
        "masked_demographic_reidentification": reidentification.masked_demographic_reidentification,
        "joinable_masked_load": joinable.joinable_masked_load,
        "prospect_solicitation_list": solicitation.prospect_solicitation_list,
    }


def find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The query of that name: a function of (session, extracts folder)."""
    try:
        return queries()[name]
    except KeyError:
        raise SystemExit(f"unknown query: {name}") from None


def _source(args) -> TableSource:
    if args.extracts:
        return ParquetExtracts(args.extracts)
    if not args.jdbc_url:
        raise SystemExit("give --extracts or --jdbc-url")
    password = os.environ.get(args.password_env) if args.password_env else None
    if args.password_env and password is None:
        raise SystemExit(f"environment variable {args.password_env} is not set")
    return JdbcSource(args.jdbc_url, args.user, password, args.driver, args.fetchsize)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lakeload")
    sub = p.add_subparsers(dest="command", required=True)

    job = sub.add_parser("job", help="refresh every table of a nightly job")
    job.add_argument("job", choices=sorted(JOBS))
    job.add_argument("--root", required=True, help="lake root")
    job.add_argument("--mask", required=True, choices=["true", "false"], help="whether to mask personal data")
    job.add_argument("--extracts", help="folder of <table>.parquet extracts")
    job.add_argument("--jdbc-url")
    job.add_argument("--user")
    job.add_argument("--password-env", help="name of the environment variable holding the password")
    job.add_argument("--driver")
    job.add_argument("--fetchsize", type=int)
    job.add_argument("--pieces", type=int, help="key ranges per table read")
    job.add_argument("--run-ts", help="run timestamp, ISO 8601 (default: now)")
    job.add_argument("--max-records-per-file", type=int)
    job.add_argument("--staged", action="store_true", help="write each table beside its snapshot first, so that a failure keeps the old one")

    query = sub.add_parser("query", help="run one analytic query and write its result")
    query.add_argument("name")
    query.add_argument("--extracts", required=True)
    query.add_argument("--out", help="folder to write the result to")
    query.add_argument("--format", default="parquet")
    query.add_argument("--explain", action="store_true", help="print the formatted physical plan instead of writing")
    return p


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"lakeload-{args.command}").getOrCreate()
    if args.command == "job":
        run_ts = dt.datetime.fromisoformat(args.run_ts) if args.run_ts else None
        summary = run_job(
            spark,
            _source(args),
            JOBS[args.job],
            args.root,
            args.mask,
            run_ts,
            max_records_per_file=args.max_records_per_file,
            pieces=args.pieces,
            staged=args.staged,
        )
        for row in summary.collect():
            print(f"{row['TableName']}\t{row['JobName']}\t{row['row_count']}")
    else:
        result = find_query(args.name)(spark, args.extracts)
        if args.explain:
            result.explain(mode="formatted")
        elif args.out:
            result.write.mode("overwrite").format(args.format).save(args.out)
        else:
            raise SystemExit("give --out or --explain")
    return 0


if __name__ == "__main__":
    sys.exit(main())
