"""DuckDB statements of what the employee and department queries return, over views
``employees`` and ``departments``."""

_EMPLOYEE_STRUCT = ("struct_pack(id := e.id, name := e.name, joining_date := e.joining_date, "
                    "dept_id := e.dept_id, is_active := e.is_active)")

DEPT_EARLIEST_JOINING_DEFAULT_SQL = """
WITH last_name AS (SELECT id, max(dept_name) AS dept_name FROM departments GROUP BY id),
named AS (
  SELECT coalesce(d.dept_name, '') AS dept_name, e.joining_date
  FROM employees AS e LEFT JOIN last_name AS d ON e.dept_id = d.id
)
SELECT dept_name, least('9999-99-99', coalesce(min(joining_date), '9999-99-99')) AS min_joining_date
FROM named GROUP BY dept_name
"""

EMPLOYEE_MAX_ID_SQL = "SELECT max(id) AS max_id FROM employees"

DEPT_MAX_EMPLOYEE_ID_SQL = "SELECT dept_id, max(id) AS max_id FROM employees GROUP BY dept_id"

DEPT_LATEST_JOINING_DATE_SQL = """
SELECT dept_id, greatest('0000-00-00', coalesce(max(joining_date), '0000-00-00')) AS latest_joining_date
FROM employees GROUP BY dept_id
"""

DEPT_EARLIEST_JOINING_BY_ID_SQL = """
SELECT dept_id, least('9999-99-99', coalesce(min(joining_date), '9999-99-99')) AS earliest_joining_date
FROM employees GROUP BY dept_id
"""

DEPT_LATEST_JOINING_USER_AGGREGATE_SQL = """
SELECT dept_id, greatest('0000-00-00', coalesce(max(joining_date), '0000-00-00')) AS latest_joining_date,
       count(*) AS employees
FROM employees GROUP BY dept_id
"""

EMPLOYEE_SPLIT_REUNITE_SQL = "SELECT * FROM employees"

EMPLOYEE_BUCKET_ASSIGNMENT_SQL = """
SELECT *, CAST(CAST('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % 3 AS INTEGER) AS bucket
FROM employees
"""

DEPT_EMPLOYEE_COGROUP_SQL = f"""
WITH keys AS (SELECT dept_id AS k FROM employees UNION SELECT id FROM departments)
SELECT k AS dept_id,
       coalesce((SELECT list({_EMPLOYEE_STRUCT}) FROM employees AS e WHERE e.dept_id IS NOT DISTINCT FROM k),
                []) AS employees,
       coalesce((SELECT list(struct_pack(id := d.id, dept_name := d.dept_name)) FROM departments AS d
                 WHERE d.id IS NOT DISTINCT FROM k), []) AS departments
FROM keys
"""

EMPLOYEE_DEPARTMENT_DEFAULT_SQL = """
WITH last_name AS (SELECT id, max(dept_name) AS dept_name FROM departments GROUP BY id)
SELECT e.id, e.name, e.joining_date, e.dept_id, e.is_active, coalesce(d.dept_name, '') AS dept_name
FROM employees AS e LEFT JOIN last_name AS d ON e.dept_id = d.id
"""

EMPLOYEE_DEPARTMENT_LEFT_OUTER_SQL = """
SELECT e.id, e.name, e.joining_date, e.dept_id, e.is_active,
       CASE WHEN d.id IS NULL THEN NULL ELSE struct_pack(id := d.id, dept_name := d.dept_name) END AS department
FROM employees AS e LEFT JOIN departments AS d ON e.dept_id = d.id
"""

EMPLOYEES_GROUPED_BY_DEPT_SQL = "SELECT dept_id, list(id) AS employee_ids FROM employees GROUP BY dept_id"

DEPARTMENTS_WITHOUT_EMPLOYEES_SQL = """
SELECT DISTINCT id, dept_name FROM departments AS d
WHERE NOT EXISTS (SELECT 1 FROM employees AS e WHERE e.dept_id = d.id)
"""

EMPLOYEES_UNKNOWN_DEPARTMENT_SQL = """
SELECT e.*, CASE WHEN e.dept_id IS NULL THEN 'null_dept_id' ELSE 'unknown_dept_id' END AS reason
FROM employees AS e
WHERE e.dept_id IS NULL OR NOT EXISTS (SELECT 1 FROM departments AS d WHERE d.id = e.dept_id)
"""

DEPT_HEADCOUNT_BY_NAME_SQL = """
SELECT d.dept_name, count(DISTINCT e.id) AS employees,
       count(DISTINCT e.id) FILTER (WHERE e.is_active) AS active_employees
FROM employees AS e JOIN departments AS d ON e.dept_id = d.id
GROUP BY d.dept_name
"""

EMPLOYEE_DEPT_QUALITY_REPORT_SQL = """
SELECT
  (SELECT count(*) FROM employees) AS employee_records,
  (SELECT count(DISTINCT id) FROM employees) AS distinct_employee_ids,
  (SELECT count(*) FROM employees WHERE dept_id IS NULL) AS null_dept_id,
  (SELECT count(*) FROM employees AS e WHERE dept_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM departments AS d WHERE d.id = e.dept_id)) AS unknown_dept_id,
  (SELECT count(*) FROM employees WHERE joining_date IS NULL) AS null_joining_date,
  (SELECT count(*) FROM employees WHERE joining_date = '') AS empty_joining_date,
  (SELECT count(*) FROM employees WHERE joining_date <> ''
     AND NOT regexp_full_match(joining_date, '\\d{4}-\\d{2}-\\d{2}')) AS unpadded_joining_date,
  (SELECT count(*) FROM departments) AS department_records,
  (SELECT count(*) FROM (SELECT id FROM departments GROUP BY id HAVING count(*) > 1)) AS duplicated_dept_ids,
  (SELECT count(DISTINCT id) FROM departments AS d
     WHERE NOT EXISTS (SELECT 1 FROM employees AS e WHERE e.dept_id = d.id)) AS unused_dept_ids
"""

DEPT_GROUP_USER_FUNCTION_SQL = """
SELECT dept_id, count(*) AS employees,
       min(joining_date) FILTER (WHERE joining_date <> '') AS earliest,
       max(joining_date) FILTER (WHERE joining_date <> '') AS latest
FROM employees GROUP BY dept_id
"""
