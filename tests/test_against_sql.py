"""Each job against its DuckDB statement, as multisets of rows."""

from __future__ import annotations

import os

import pytest

from duesrecon.plans import audits, matching, quarantine, reports, standardize
from duesrecon.plans import statements as S
from tests.conftest import data_root
from tests.helpers import as_multiset, diff, duckdb_rows, spark_rows

CASES = {
    "parse_date": (standardize.parse_date, S.PARSE_DATE_SQL),
    "fill_missing": (standardize.fill_missing, S.FILL_MISSING_SQL),
    "normalize_text": (standardize.normalize_text, S.NORMALIZE_TEXT_SQL),
    "standardize_table": (standardize.standardize_table, S.STANDARDIZE_TABLE_SQL),
    "member_age": (standardize.member_age, S.MEMBER_AGE_SQL),
    "parse_age_band": (standardize.parse_age_band, S.PARSE_AGE_BAND_SQL),
    "invalid_age_bands": (standardize.invalid_age_bands, S.INVALID_AGE_BANDS_SQL),
    "clean_members": (standardize.clean_members, S.CLEAN_MEMBERS_SQL),
    "clean_payments": (standardize.clean_payments, S.CLEAN_PAYMENTS_SQL),
    "clean_fees": (standardize.clean_fees, S.CLEAN_FEES_SQL),
    "rename_columns": (standardize.rename_columns, S.RENAME_COLUMNS_SQL),
    "has_missing": (standardize.has_missing, S.HAS_MISSING_SQL),
    "missing_value_profile": (standardize.missing_value_profile, S.MISSING_VALUE_PROFILE_SQL),
    "drop_repeated_keys": (quarantine.drop_repeated_keys, S.DROP_REPEATED_KEYS_SQL),
    "duplicate_member_quarantine": (quarantine.duplicate_member_quarantine, S.DUPLICATE_MEMBER_QUARANTINE_SQL),
    "repeated_keys": (quarantine.repeated_keys, S.REPEATED_KEYS_SQL),
    "repeated_key_rows": (quarantine.repeated_key_rows, S.REPEATED_KEY_ROWS_SQL),
    "repeated_payer_payments": (quarantine.repeated_payer_payments, S.REPEATED_PAYER_PAYMENTS_SQL),
    "duplicate_member_payments": (quarantine.duplicate_member_payments, S.DUPLICATE_MEMBER_PAYMENTS_SQL),
    "invalid_birth_date_quarantine": (quarantine.invalid_birth_date_quarantine, S.INVALID_BIRTH_DATE_QUARANTINE_SQL),
    "quarantine_duplicates": (quarantine.quarantine_duplicates, S.QUARANTINE_DUPLICATES_SQL),
    "quarantine_bad_dates": (quarantine.quarantine_bad_dates, S.QUARANTINE_BAD_DATES_SQL),
    "rows_for_keys": (quarantine.rows_for_keys, S.ROWS_FOR_KEYS_SQL),
    "invalid_date_rows": (quarantine.invalid_date_rows, S.INVALID_DATE_ROWS_SQL),
    "valid_date_rows": (quarantine.valid_date_rows, S.VALID_DATE_ROWS_SQL),
    "unknown_member_payments": (quarantine.unknown_member_payments, S.UNKNOWN_MEMBER_PAYMENTS_SQL),
    "members_without_payments": (quarantine.members_without_payments, S.MEMBERS_WITHOUT_PAYMENTS_SQL),
    "drop_repeated_order_lines": (quarantine.drop_repeated_order_lines, S.DROP_REPEATED_ORDER_LINES_SQL),
    "enrich_payments": (matching.enrich_payments, S.ENRICH_PAYMENTS_SQL),
    "period_fee_candidates": (matching.period_fee_candidates, S.PERIOD_FEE_CANDIDATES_SQL),
    "age_band_join": (matching.age_band_join, S.AGE_BAND_JOIN_SQL),
    "wrong_type_flag": (matching.wrong_type_flag, S.WRONG_TYPE_FLAG_SQL),
    "wrong_amount_flag": (matching.wrong_amount_flag, S.WRONG_AMOUNT_FLAG_SQL),
    "fee_difference": (matching.fee_difference, S.FEE_DIFFERENCE_SQL),
    "report_projection": (matching.report_projection, S.RECONCILE_PAYMENTS_SQL),
    "reconcile_payments": (matching.reconcile_payments, S.RECONCILE_PAYMENTS_SQL),
    "reconcile_member_periods": (matching.reconcile_member_periods, S.RECONCILE_MEMBER_PERIODS_SQL),
    "expected_fees": (matching.expected_fees, S.EXPECTED_FEES_SQL),
    "paid_tier_match": (matching.paid_tier_match, S.PAID_TIER_MATCH_SQL),
    "payment_outcomes": (reports.payment_outcomes, S.PAYMENT_OUTCOMES_SQL),
    "outcome_counts": (reports.outcome_counts, S.OUTCOME_COUNTS_SQL),
    "reconciliation_summary": (reports.reconciliation_summary, S.RECONCILIATION_SUMMARY_SQL),
    "member_balance": (reports.member_balance, S.MEMBER_BALANCE_SQL),
    "wrong_type_members": (reports.wrong_type_members, S.WRONG_TYPE_MEMBERS_SQL),
    "paid_date_lateness": (reports.paid_date_lateness, S.PAID_DATE_LATENESS_SQL),
    "member_type_corrections": (matching.member_type_corrections, S.MEMBER_TYPE_CORRECTIONS_SQL),
    "primary_key_audit": (audits.primary_key_audit, S.PRIMARY_KEY_AUDIT_SQL),
    "relationship_audit": (audits.relationship_audit, S.RELATIONSHIP_AUDIT_SQL),
    "fee_schedule_audit": (audits.fee_schedule_audit, S.FEE_SCHEDULE_AUDIT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, name, scale):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root(), scale)
    got = as_multiset(spark_rows(job(spark, data_dir)))
    want = as_multiset(duckdb_rows(data_dir, sql))
    assert got == want, diff(got, want)


# Jobs that do not parse fee bands, checked on the small tables with nulls, repeated rows
# and repeated keys (their fee schedule holds a label that must stop a reconciliation).
ODD_CASES = [
    "parse_date", "fill_missing", "normalize_text", "standardize_table", "member_age", "invalid_age_bands",
    "clean_members", "clean_payments", "has_missing", "missing_value_profile", "drop_repeated_keys",
    "duplicate_member_quarantine", "repeated_keys", "repeated_key_rows", "repeated_payer_payments",
    "duplicate_member_payments", "invalid_birth_date_quarantine", "quarantine_duplicates", "quarantine_bad_dates",
    "rows_for_keys", "invalid_date_rows", "valid_date_rows", "unknown_member_payments", "members_without_payments",
    "drop_repeated_order_lines", "primary_key_audit", "relationship_audit", "paid_date_lateness",
]


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_statement_on_odd_rows(spark, name):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root(), "odd")
    got = as_multiset(spark_rows(job(spark, data_dir)))
    want = as_multiset(duckdb_rows(data_dir, sql))
    assert got == want, diff(got, want)


def test_bad_fee_label_stops_the_reconciliation(spark):
    with pytest.raises(ValueError):
        matching.reconcile_payments(spark, os.path.join(data_root(), "odd"))
