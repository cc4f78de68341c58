"""Each query against its reference SQL, run by DuckDB over the same tables (sf0.01)."""

from __future__ import annotations

import pytest

from compare import assert_same
from rosterkit.plans import attendance, national, reports

CASES = {
    "hub_config": (attendance.hub_config, attendance.HUB_CONFIG_SQL),
    "roster_scan": (attendance.roster_scan, attendance.ROSTER_SCAN_SQL),
    "hub_signups": (attendance.hub_signups, attendance.HUB_SIGNUPS_SQL),
    "latest_participation": (attendance.latest_participation, attendance.LATEST_PARTICIPATION_SQL),
    "attendance_rollup": (attendance.attendance_rollup, attendance.ATTENDANCE_ROLLUP_SQL),
    "member_status": (attendance.member_status, attendance.MEMBER_STATUS_SQL),
    "new_event_contacts": (attendance.new_event_contacts, attendance.NEW_EVENT_CONTACTS_SQL),
    "hub_attendance_totals": (attendance.hub_attendance_totals, attendance.HUB_ATTENDANCE_TOTALS_SQL),
    "orphan_events": (attendance.orphan_events, attendance.ORPHAN_EVENTS_SQL),
    "hub_quarantine": (attendance.hub_quarantine, attendance.HUB_QUARANTINE_SQL),
    "zip_radius": (national.zip_radius, national.ZIP_RADIUS_SQL),
    "territory_addresses": (national.territory_addresses, national.TERRITORY_ADDRESSES_SQL),
    "latest_address": (national.latest_address, national.LATEST_ADDRESS_SQL),
    "exclude_merged": (national.exclude_merged, national.EXCLUDE_MERGED_SQL),
    "first_email": (national.first_email, national.FIRST_EMAIL_SQL),
    "subscribed_email": (national.subscribed_email, national.SUBSCRIBED_EMAIL_SQL),
    "first_phone": (national.first_phone, national.FIRST_PHONE_SQL),
    "opted_in_phone": (national.opted_in_phone, national.OPTED_IN_PHONE_SQL),
    "assemble_contacts": (national.assemble_contacts, national.ASSEMBLE_CONTACTS_SQL),
    "adult_contacts": (national.adult_contacts, national.ADULT_CONTACTS_SQL),
    "national_contacts": (national.national_contacts, national.NATIONAL_CONTACTS_SQL),
    "consent_gaps": (national.consent_gaps, national.CONSENT_GAPS_SQL),
    "territory_reach": (national.territory_reach, national.TERRITORY_REACH_SQL),
    "territory_overlap": (national.territory_overlap, national.TERRITORY_OVERLAP_SQL),
    "national_watermark": (national.national_watermark, national.NATIONAL_WATERMARK_SQL),
    "addresses_since": (national.addresses_since, national.ADDRESSES_SINCE_SQL),
    "precedence_union": (national.precedence_union, national.PRECEDENCE_UNION_SQL),
    "roster_growth": (reports.roster_growth, reports.ROSTER_GROWTH_SQL),
    "roster_summary": (reports.roster_summary, reports.ROSTER_SUMMARY_SQL),
    "multi_hub_people": (reports.multi_hub_people, reports.MULTI_HUB_PEOPLE_SQL),
    "duplicate_roster_emails": (reports.duplicate_roster_emails, reports.DUPLICATE_ROSTER_EMAILS_SQL),
    "email_case_conflicts": (reports.email_case_conflicts, reports.EMAIL_CASE_CONFLICTS_SQL),
    "normalized_contacts": (reports.normalized_contacts, reports.NORMALIZED_CONTACTS_SQL),
    "snapshot_members": (reports.snapshot_members, reports.SNAPSHOT_MEMBERS_SQL),
    "long_phone_report": (reports.long_phone_report, reports.LONG_PHONE_REPORT_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
def test_matches_reference_sql(name, spark, duck, sf001):
    query, sql = CASES[name]
    assert_same(query(spark, sf001), duck, sql)


@pytest.fixture(scope="module")
def duck_sf01():
    import duckdb

    from tables import TABLES, data_root

    folder = f"{data_root()}/sf0.1"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con, folder
    con.close()
