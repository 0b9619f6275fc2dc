"""Each report equals its expected-result SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from loanlake.plans import activity as A
from loanlake.plans import directory as D
from loanlake.plans import enrichment as E
from loanlake.plans import metrics as M
from loanlake.plans import reports as R
from loanlake.plans import revisions as V
from loanlake.plans import steps as P
from loanlake.plans import summaries as Y
from loanlake.sources import directory as DS
from loanlake.streaming import jobs as S
from tests.expected_sql import assert_same

CASES = [
    (A.amounts_by_quarter_program_report, A.AMOUNTS_BY_QUARTER_PROGRAM_SQL),
    (A.average_loan_size_report, A.AVERAGE_LOAN_SIZE_SQL),
    (A.award_year_program_totals_report, A.AWARD_YEAR_PROGRAM_TOTALS_SQL),
    (A.activity_by_school_type_report, A.ACTIVITY_BY_SCHOOL_TYPE_SQL),
    (A.school_quarter_totals_report, A.SCHOOL_QUARTER_TOTALS_SQL),
    (A.top_schools_per_quarter_report, A.TOP_SCHOOLS_PER_QUARTER_SQL),
    (A.school_quarter_change_report, A.SCHOOL_QUARTER_CHANGE_SQL),
    (A.school_growth_by_award_year_report, A.SCHOOL_GROWTH_BY_AWARD_YEAR_SQL),
    (A.program_share_by_school_report, A.PROGRAM_SHARE_BY_SCHOOL_SQL),
    (A.disbursement_ratio_by_school_report, A.DISBURSEMENT_RATIO_BY_SCHOOL_SQL),
    (A.reporting_coverage_report, A.REPORTING_COVERAGE_SQL),
    (A.new_schools_per_quarter_report, A.NEW_SCHOOLS_PER_QUARTER_SQL),
    (A.school_reporting_gaps_report, A.SCHOOL_REPORTING_GAPS_SQL),
    (A.period_validation_report, A.PERIOD_VALIDATION_SQL),
    (A.activity_profile_report, A.ACTIVITY_PROFILE_SQL),
    (A.ope_id_format_audit_report, A.OPE_ID_FORMAT_AUDIT_SQL),
    (A.school_name_conflicts_report, A.SCHOOL_NAME_CONFLICTS_SQL),
    (A.latest_load_time_report, A.LATEST_LOAD_TIME_SQL),
    (E.unmatched_activity_codes_report, E.UNMATCHED_ACTIVITY_CODES_SQL),
    (E.padded_code_matches_report, E.PADDED_CODE_MATCHES_SQL),
    (E.match_rate_by_quarter_report, E.MATCH_RATE_BY_QUARTER_SQL),
    (E.directory_fanout_report, E.DIRECTORY_FANOUT_SQL),
    (E.fanout_amount_check_report, E.FANOUT_AMOUNT_CHECK_SQL),
    (E.state_mismatch_report, E.STATE_MISMATCH_SQL),
    (E.enrich_activity_job, E.ENRICH_ACTIVITY_SQL),
    (E.enrich_activity_latest_job, E.ENRICH_ACTIVITY_LATEST_DIRECTORY_SQL),
    (E.enrich_activity_as_of_quarter_job, E.ENRICH_ACTIVITY_AS_OF_QUARTER_SQL),
    (E.link_unmatched_schools_report, E.LINK_UNMATCHED_SCHOOLS_SQL),
    (D.directory_latest_per_school_report, D.DIRECTORY_LATEST_PER_SCHOOL_SQL),
    (D.directory_field_profile_report, D.DIRECTORY_FIELD_PROFILE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_medium_tables(spark, sf_medium, fn, sql):
    assert_same(fn(spark, sf_medium), sf_medium, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_tables(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


WORKBOOK_CASES = [
    (R.list_report_workbooks_report, R.LIST_REPORT_WORKBOOKS_SQL),
    (R.report_rejects_report, R.REPORT_REJECTS_SQL),
    (R.cleaned_output_names_report, R.CLEANED_OUTPUT_NAMES_SQL),
    (R.extract_report_periods_report, R.EXTRACT_REPORT_PERIODS_SQL),
    (R.report_headers_report, R.REPORT_HEADERS_SQL),
    (R.union_reports_by_position_report, R.UNION_REPORTS_BY_POSITION_SQL),
    (R.clean_reports_report, R.CLEAN_REPORTS_SQL),
    (R.amount_parse_failures_report, R.AMOUNT_PARSE_FAILURES_SQL),
    (R.consolidate_activity_job, R.CONSOLIDATE_ACTIVITY_SQL),
    (V.apply_report_revisions_job, V.REVISED_ACTIVITY_SQL),
    (P.report_preamble_rows, P.REPORT_PREAMBLE_ROWS_SQL),
    (P.preamble_text, P.PREAMBLE_TEXT_SQL),
    (P.load_stamp_epochs, P.LOAD_STAMP_EPOCHS_SQL),
    (P.join_keys_as_text, P.JOIN_KEYS_AS_TEXT_SQL),
    (P.distinct_rows_per_workbook, R.DISTINCT_ROWS_PER_WORKBOOK_SQL),
    (P.rounded_amounts, R.ROUNDED_AMOUNTS_SQL),
    (P.rows_with_load_time, R.ROWS_WITH_LOAD_TIME_SQL),
    (R.load_summary_report, R.LOAD_SUMMARY_SQL),
    (Y.load_award_year_summaries_job, Y.LOAD_AWARD_YEAR_SUMMARIES_SQL),
    (R.campus_suffix_merges_report, R.CAMPUS_SUFFIX_MERGES_SQL),
    (R.conflicting_reports_report, R.CONFLICTING_REPORTS_SQL),
    (R.duplicate_rows_by_workbook_report, R.DUPLICATE_ROWS_BY_WORKBOOK_SQL),
    (S.convert_directory_job, DS.CONVERT_DIRECTORY_SQL),
    (A.preview_activity_report, A.PREVIEW_ACTIVITY_SQL),
    (E.state_program_rollup_report, E.STATE_PROGRAM_ROLLUP_SQL),
    (M.amounts_by_state_job, E.AMOUNTS_BY_STATE_SQL),
    (M.amounts_by_quarter_program_job, A.AMOUNTS_BY_QUARTER_PROGRAM_SQL),
    (M.snapshot_activity_job, A.SNAPSHOT_ACTIVITY_SQL),
    (M.publish_activity_verified_job, A.PUBLISH_ACTIVITY_VERIFIED_SQL),
]


@pytest.mark.parametrize("fn,sql", WORKBOOK_CASES, ids=[c[0].__name__ for c in WORKBOOK_CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_table_jobs_match_sql(spark, which, fn, sql):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(fn(spark, folder), folder, sql)
