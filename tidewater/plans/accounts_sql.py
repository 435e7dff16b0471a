"""DuckDB statements of what the account queries return, over a view named ``accounts``."""

_STATUS = "CASE WHEN is_active THEN 'approved' ELSE 'rejected' END"

ACCOUNT_ADULTS_SQL = "SELECT * FROM accounts WHERE age >= 18"

ACCOUNT_AGE_TEXT_SQL = """
SELECT account_id, name, CAST(age AS VARCHAR) AS age, gender, email, is_active FROM accounts
"""

ACCOUNT_EMAILS_SQL = "SELECT email FROM accounts"

ACCOUNT_STATUS_SQL = f"SELECT *, {_STATUS} AS status FROM accounts"

ACCOUNT_STATUS_NESTED_SQL = f"""
SELECT struct_pack(account_id := account_id, name := name, age := age, gender := gender,
                   email := email, is_active := is_active) AS account,
       {_STATUS} AS status
FROM accounts
"""

ACCOUNT_STATUS_BY_GENDER_SQL = f"""
SELECT gender, {_STATUS} AS status, count(DISTINCT account_id) AS accounts
FROM accounts GROUP BY 1, 2
"""

ACCOUNT_QUALITY_REPORT_SQL = """
SELECT count(*) AS records,
       count(DISTINCT account_id) AS distinct_accounts,
       count(*) - count(DISTINCT account_id) AS repeated_records,
       count(*) FILTER (WHERE age IS NULL) AS null_age,
       count(*) FILTER (WHERE age < 0 OR age > 120) AS implausible_age,
       count(*) FILTER (WHERE is_active IS NULL) AS null_is_active,
       count(*) FILTER (WHERE email IS NULL) AS null_email,
       count(*) FILTER (WHERE email NOT LIKE '%@%') AS email_without_at,
       count(*) FILTER (WHERE email <> lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g'))) AS email_not_normalized
FROM accounts
"""
