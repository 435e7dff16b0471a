"""Every query with a DuckDB statement of its result agrees with it on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_bag
from tests.conftest import duck_for
from tidewater.plans import accounts, accounts_sql, employees, employees_sql, flights, flights_sql, text, text_sql

CASES = [
    (accounts.account_adults, accounts_sql.ACCOUNT_ADULTS_SQL),
    (accounts.account_age_text, accounts_sql.ACCOUNT_AGE_TEXT_SQL),
    (accounts.account_emails, accounts_sql.ACCOUNT_EMAILS_SQL),
    (accounts.account_status, accounts_sql.ACCOUNT_STATUS_SQL),
    (accounts.account_screening, accounts_sql.ACCOUNT_STATUS_SQL),
    (accounts.account_status_row_processor, accounts_sql.ACCOUNT_STATUS_SQL),
    (accounts.account_status_nested, accounts_sql.ACCOUNT_STATUS_NESTED_SQL),
    (accounts.account_status_by_gender, accounts_sql.ACCOUNT_STATUS_BY_GENDER_SQL),
    (accounts.account_quality_report, accounts_sql.ACCOUNT_QUALITY_REPORT_SQL),
    (employees.dept_earliest_joining_default, employees_sql.DEPT_EARLIEST_JOINING_DEFAULT_SQL),
    (employees.employee_max_id, employees_sql.EMPLOYEE_MAX_ID_SQL),
    (employees.dept_max_employee_id, employees_sql.DEPT_MAX_EMPLOYEE_ID_SQL),
    (employees.dept_latest_joining_date, employees_sql.DEPT_LATEST_JOINING_DATE_SQL),
    (employees.dept_earliest_joining_by_id, employees_sql.DEPT_EARLIEST_JOINING_BY_ID_SQL),
    (employees.dept_latest_joining_user_aggregate, employees_sql.DEPT_LATEST_JOINING_USER_AGGREGATE_SQL),
    (employees.employee_split_reunite, employees_sql.EMPLOYEE_SPLIT_REUNITE_SQL),
    (employees.employee_bucket_assignment, employees_sql.EMPLOYEE_BUCKET_ASSIGNMENT_SQL),
    (employees.dept_employee_cogroup, employees_sql.DEPT_EMPLOYEE_COGROUP_SQL),
    (employees.employee_department_default, employees_sql.EMPLOYEE_DEPARTMENT_DEFAULT_SQL),
    (employees.employee_department_left_outer, employees_sql.EMPLOYEE_DEPARTMENT_LEFT_OUTER_SQL),
    (employees.employees_grouped_by_dept, employees_sql.EMPLOYEES_GROUPED_BY_DEPT_SQL),
    (employees.departments_without_employees, employees_sql.DEPARTMENTS_WITHOUT_EMPLOYEES_SQL),
    (employees.employees_unknown_department, employees_sql.EMPLOYEES_UNKNOWN_DEPARTMENT_SQL),
    (employees.dept_headcount_by_name, employees_sql.DEPT_HEADCOUNT_BY_NAME_SQL),
    (employees.employee_dept_quality_report, employees_sql.EMPLOYEE_DEPT_QUALITY_REPORT_SQL),
    (employees.dept_group_user_function, employees_sql.DEPT_GROUP_USER_FUNCTION_SQL),
    (flights.flights_typed_projection, flights_sql.FLIGHTS_TYPED_PROJECTION_SQL),
    (flights.flights_airport_altitude_pairs, flights_sql.FLIGHTS_AIRPORT_ALTITUDE_PAIRS_SQL),
    (flights.flights_altitude_diff_by_origin, flights_sql.FLIGHTS_ALTITUDE_DIFF_BY_ORIGIN_SQL),
    (flights.flights_altitude_diff_sql, flights_sql.FLIGHTS_ALTITUDE_DIFF_BY_ORIGIN_SQL),
    (flights.flights_numeric_means_frame, flights_sql.FLIGHTS_NUMERIC_MEANS_BY_ORIGIN_SQL),
    (flights.route_altitude_profile, flights_sql.ROUTE_ALTITUDE_PROFILE_SQL),
    (flights.flights_numeric_means_by_origin, flights_sql.FLIGHTS_NUMERIC_MEANS_BY_ORIGIN_SQL),
    (flights.route_flight_counts, flights_sql.ROUTE_FLIGHT_COUNTS_SQL),
    (flights.airline_distance_totals, flights_sql.AIRLINE_DISTANCE_TOTALS_SQL),
    (flights.origin_cancellation_rate, flights_sql.ORIGIN_CANCELLATION_RATE_SQL),
    (flights.daily_flight_counts_filled, flights_sql.DAILY_FLIGHT_COUNTS_FILLED_SQL),
    (flights.flights_quality_report, flights_sql.FLIGHTS_QUALITY_REPORT_SQL),
    (flights.airport_code_conflicts, flights_sql.AIRPORT_CODE_CONFLICTS_SQL),
    (flights.airport_hops_from_hub, flights_sql.AIRPORT_HOPS_FROM_HUB_SQL),
    (flights.flights_csv_ingest, flights_sql.FLIGHTS_CSV_INGEST_SQL),
    (flights.flights_dedup_redeliveries, flights_sql.FLIGHTS_DEDUP_REDELIVERIES_SQL),
    (flights.flights_csv_quarantine, flights_sql.FLIGHTS_CSV_QUARANTINE_SQL),
    (text.line_stats_by_file, text_sql.LINE_STATS_BY_FILE_SQL),
    (flights.flights_upsert_corrections, flights_sql.FLIGHTS_UPSERT_CORRECTIONS_SQL),
    (text.word_count_unicode, text_sql.WORD_COUNT_UNICODE_SQL),
    (text.word_count_contraction, text_sql.WORD_COUNT_CONTRACTION_SQL),
    (text.word_count_user_tokenizer, text_sql.WORD_COUNT_CONTRACTION_SQL),
    (text.word_count_ascii_clean, text_sql.WORD_COUNT_ASCII_CLEAN_SQL),
    (text.word_count_by_file, text_sql.WORD_COUNT_BY_FILE_SQL),
    (text.line_tokens_unicode, text_sql.LINE_TOKENS_UNICODE_SQL),
    (text.line_tokens_contraction, text_sql.LINE_TOKENS_CONTRACTION_SQL),
    (text.line_tokens_ascii, text_sql.LINE_TOKENS_ASCII_SQL),
    (text.token_occurrences, text_sql.TOKEN_OCCURRENCES_SQL),
    (text.clean_lines, text_sql.CLEAN_LINES_SQL),
    (text.line_profile, text_sql.LINE_PROFILE_SQL),
    (text.line_length_stats_raw_bytes, text_sql.LINE_LENGTH_STATS_RAW_BYTES_SQL),
    (text.line_length_stats_trimmed_utf16, text_sql.LINE_LENGTH_STATS_TRIMMED_UTF16_SQL),
    (text.blank_line_counts, text_sql.BLANK_LINE_COUNTS_SQL),
    (text.small_word_count, text_sql.SMALL_WORD_COUNT_SQL),
    (text.top_words, text_sql.TOP_WORDS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_duckdb(spark, sf001, duck, query, sql):
    assert_same_bag(query(spark, sf001), duck, sql)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck_for(odd)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_duckdb_on_odd_rows(spark, odd, duck_odd, query, sql):
    """The same checks on tables with extra nulls, repeated rows and repeated keys."""
    assert_same_bag(query(spark, odd), duck_odd, sql)
