"""Employee and department jobs: lookups with explicit match policies, per-department
aggregates, cogroups, user aggregates and a quality profile.

Departments are a fixed-size dimension. Lookups reduce it to one row per id (or keep
every row when all matches are wanted) and broadcast it after a size check, so the
employee side is never shuffled for a join. One department holds about a tenth of all
employees; every aggregate here is partial in the map tasks, so that department costs one
partial row per task. Only the queries whose result *is* a list per department
(cogroup, grouped ids) gather a department's rows into one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import is_padded_iso_date
from tidewater.operators.aggregates import earliest_with_ceiling, latest_with_floor
from tidewater.operators.custom import MergeableAggregate, aggregate_by_key, apply_to_groups
from tidewater.operators.joins import cogroup, left_outer_struct, lookup_join
from tidewater.operators.splits import assign_buckets, split, union_all
from tidewater.sources.files import read_table

EMPLOYEE_COLUMNS = ["id", "name", "joining_date", "dept_id", "is_active"]
DEPARTMENT_COLUMNS = ["id", "dept_name"]
DATE_FLOOR = "0000-00-00"
DATE_CEILING = "9999-99-99"
MISSING_DEPARTMENT = "missing department id"


def read_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employees").select(*EMPLOYEE_COLUMNS)


def read_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "departments").select(*DEPARTMENT_COLUMNS)


# ---------------------------------------------------------------------------------------
# Lookups of the department name
# ---------------------------------------------------------------------------------------

def with_first_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Smallest matching dept_name per employee; fails naming an employee's missing id."""
    return lookup_join(employees, "dept_id", departments, "id", "dept_name",
                       on_missing="error", on_duplicate="first", missing_message=MISSING_DEPARTMENT)


def with_last_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Largest matching dept_name per employee, or ``''`` when none matches."""
    return lookup_join(employees, "dept_id", departments, "id", "dept_name",
                       on_missing="default", on_duplicate="last", default="")


def with_every_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per (employee, matching department record); fails on a missing id."""
    return lookup_join(employees, "dept_id", departments, "id", "dept_name",
                       on_missing="error", on_duplicate="all", missing_message=MISSING_DEPARTMENT)


def earliest_by_name(pairs: DataFrame, ceiling: str | None = None) -> DataFrame:
    """Smallest joining date (as text) per department name."""
    return pairs.groupBy("dept_name").agg(
        earliest_with_ceiling("joining_date", ceiling).alias("min_joining_date"))


def employee_department_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee with its first matching department name; fails on an unknown id."""
    return with_first_department(read_employees(spark, tables_dir), read_departments(spark, tables_dir))


def employee_department_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee with its last matching department name, or an empty name."""
    return with_last_department(read_employees(spark, tables_dir), read_departments(spark, tables_dir))


def employee_department_left_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees left-joined to department records, the match as a nullable struct."""
    return left_outer_struct(read_employees(spark, tables_dir), "dept_id",
                             read_departments(spark, tables_dir), "id", "department")


def employee_department_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (employee, department record) pair; fails when an employee has no department."""
    return with_every_department(read_employees(spark, tables_dir), read_departments(spark, tables_dir))


def dept_earliest_joining_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest joining date per department name via the first-match lookup (fails on a miss)."""
    pairs = with_first_department(read_employees(spark, tables_dir), read_departments(spark, tables_dir))
    return earliest_by_name(pairs)


def dept_earliest_joining_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest joining date per department name via the last-match lookup, ceiling 9999-99-99."""
    pairs = with_last_department(read_employees(spark, tables_dir), read_departments(spark, tables_dir))
    return earliest_by_name(pairs, DATE_CEILING)


def dept_earliest_joining_all_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest joining date per department name over every matching pair (fails on a miss)."""
    pairs = with_every_department(read_employees(spark, tables_dir), read_departments(spark, tables_dir))
    return earliest_by_name(pairs)


# ---------------------------------------------------------------------------------------
# Aggregates per department id
# ---------------------------------------------------------------------------------------

def employee_max_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest employee id (one row, null when there are no employees)."""
    return read_employees(spark, tables_dir).agg(F.max("id").alias("max_id"))


def dept_max_employee_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest employee id per dept_id as stored."""
    return read_employees(spark, tables_dir).groupBy("dept_id").agg(F.max("id").alias("max_id"))


def dept_latest_joining_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest joining date per dept_id, compared as text, never below 0000-00-00."""
    return read_employees(spark, tables_dir).groupBy("dept_id").agg(
        latest_with_floor("joining_date", DATE_FLOOR).alias("latest_joining_date"))


def dept_earliest_joining_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest joining date per dept_id, compared as text, starting from 9999-99-99."""
    return read_employees(spark, tables_dir).groupBy("dept_id").agg(
        earliest_with_ceiling("joining_date", DATE_CEILING).alias("earliest_joining_date"))


class LatestDateAndCount(MergeableAggregate):
    """User aggregate: (latest date as text with a floor, row count) from joining dates."""

    state_schema = "latest_joining_date string, employees bigint"
    output_schema = "latest_joining_date string, employees bigint"

    def __init__(self, floor: str = DATE_FLOOR):
        self.floor = floor

    def zero(self) -> tuple:
        return (self.floor, 0)

    def add(self, acc: tuple, value) -> tuple:
        latest, n = acc
        if value is not None and value > latest:
            latest = value
        return (latest, n + 1)

    def add_many(self, acc: tuple, values: pd.Series) -> tuple:
        latest, n = acc
        present = values.dropna()
        if len(present):
            top = present.max()
            if top > latest:
                latest = top
        return (latest, n + len(values))

    def merge(self, a: tuple, b: tuple) -> tuple:
        return (max(a[0], b[0]), a[1] + b[1])

    def add_frame(self, pdf: pd.DataFrame, keys: list[str], value: str) -> pd.DataFrame:
        frame = pdf[keys].assign(__value=pdf[value].astype("string"))
        grouped = frame.groupby(keys, dropna=False, sort=False)["__value"]
        folded = grouped.agg(latest_joining_date="max", employees="size").reset_index()
        latest = folded["latest_joining_date"].fillna(self.floor)
        folded["latest_joining_date"] = latest.where(latest > self.floor, self.floor).astype(object)
        return folded[keys + ["latest_joining_date", "employees"]]


def dept_latest_joining_user_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest joining date and row count per dept_id through a mergeable user aggregate."""
    employees = read_employees(spark, tables_dir)
    return aggregate_by_key(employees, ["dept_id"], "joining_date", LatestDateAndCount())


SUMMARY_SCHEMA = pa.schema([("dept_id", pa.string()), ("employees", pa.int64()),
                            ("earliest", pa.string()), ("latest", pa.string())])


def department_summary(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group function: row count and earliest/latest non-empty joining date of one department.

    Consumes the group batch by batch, so memory does not grow with the group.
    """
    rows, low, high = 0, None, None
    for batch in batches:
        rows += batch.num_rows
        dates = batch.column("joining_date")
        dates = pc.filter(dates, pc.and_(pc.is_valid(dates), pc.not_equal(dates, "")))
        if len(dates):
            extremes = pc.min_max(dates)
            lo, hi = extremes["min"].as_py(), extremes["max"].as_py()
            low = lo if low is None or lo < low else low
            high = hi if high is None or hi > high else high
    dept_id = key[0].as_py() if key else None
    yield pa.RecordBatch.from_pydict({"dept_id": [dept_id], "employees": [rows], "earliest": [low],
                                      "latest": [high]}, schema=SUMMARY_SCHEMA)


def dept_group_user_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user function over each department's whole group of employees."""
    employees = read_employees(spark, tables_dir).select("dept_id", "joining_date")
    return apply_to_groups(employees, ["dept_id"], department_summary,
                           "dept_id string, employees bigint, earliest string, latest string")


# ---------------------------------------------------------------------------------------
# Cogroups, lists, anti-joins and quarantine
# ---------------------------------------------------------------------------------------

def dept_employee_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department id found in either table: the list of employees and of department records."""
    grouped = cogroup({
        "employees": (read_employees(spark, tables_dir), "dept_id"),
        "departments": (read_departments(spark, tables_dir), "id"),
    }, key_name="dept_id")
    return grouped.select("dept_id", "employees", "departments")


def employees_grouped_by_dept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The list of employee ids per dept_id, copies included."""
    return read_employees(spark, tables_dir).groupBy("dept_id").agg(F.collect_list("id").alias("employee_ids"))


def _referenced_ids(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Department ids that some employee refers to.

    The employees are semi-joined against the id list first, so the distinct
    that follows is bounded by the number of departments, not of employees.
    """
    ids = departments.select(F.col("id").alias("__id")).distinct()
    used = employees.select("dept_id").join(ids, F.col("dept_id") == F.col("__id"), "left_semi")
    return used.distinct()


def departments_without_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department records whose id no employee refers to."""
    employees, departments = read_employees(spark, tables_dir), read_departments(spark, tables_dir)
    used = _referenced_ids(employees, departments)
    return (departments.join(used, departments["id"] == used["dept_id"], "left_anti")
            .select("id", "dept_name").distinct())


def quarantine_unknown_departments(employees: DataFrame, departments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split employees into (matched, quarantined); quarantined rows carry a ``reason``."""
    ids = departments.select(F.col("id").alias("__id")).distinct().withColumn("__known", F.lit(True))
    marked = employees.join(ids, employees["dept_id"] == ids["__id"], "left")
    reason = (F.when(F.col("dept_id").isNull(), F.lit("null_dept_id"))
              .when(F.col("__known").isNull(), F.lit("unknown_dept_id")))
    tagged = marked.select(*[employees[c] for c in EMPLOYEE_COLUMNS], reason.alias("reason"))
    matched = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.filter(F.col("reason").isNotNull())
    return matched, quarantined


def employees_unknown_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee rows whose dept_id is null or matches no department, with the reason."""
    _, quarantined = quarantine_unknown_departments(read_employees(spark, tables_dir),
                                                    read_departments(spark, tables_dir))
    return quarantined


def run_quarantine(spark: SparkSession, employees_path: str, departments_path: str,
                   matched_path: str, quarantine_path: str) -> DataFrame:
    """Write matched employees and quarantined rows; return the quarantine read back."""
    employees = spark.read.parquet(employees_path).select(*EMPLOYEE_COLUMNS)
    departments = spark.read.parquet(departments_path).select(*DEPARTMENT_COLUMNS)
    matched, quarantined = quarantine_unknown_departments(employees, departments)
    matched.write.parquet(matched_path)
    quarantined.write.parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def dept_headcount_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct and active distinct employees per department name.

    Copies of an employee are identical, so a distinct over (name, id, is_active) leaves
    one row per employee and name, and plain counts finish the job.
    """
    employees, departments = read_employees(spark, tables_dir), read_departments(spark, tables_dir)
    names = departments.select(F.col("id").alias("__id"), "dept_name").distinct()
    pairs = employees.join(names, employees["dept_id"] == names["__id"])
    members = pairs.select("dept_name", "id", "is_active").distinct()
    return members.groupBy("dept_name").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count_if(F.col("is_active")).alias("active_employees"))


def employee_dept_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of employees and departments.

    Both tables are tagged and unioned, summarised once per department id (so a miss or
    an unused id is a property of one key), then summed into one row: a single pass with
    one shuffle of partial per-key rows.
    """
    employees, departments = read_employees(spark, tables_dir), read_departments(spark, tables_dir)
    date = F.col("joining_date")
    e = employees.select(
        F.col("dept_id").alias("key"), F.col("id"),
        F.lit(1).alias("e_rows"), F.lit(0).alias("d_rows"),
        date.isNull().cast("int").alias("null_date"),
        (date == "").cast("int").alias("empty_date"),
        ((date != "") & ~is_padded_iso_date(date)).cast("int").alias("unpadded_date"))
    d = departments.select(
        F.col("id").alias("key"), F.lit(None).cast("long").alias("id"),
        F.lit(0).alias("e_rows"), F.lit(1).alias("d_rows"),
        F.lit(0).alias("null_date"), F.lit(0).alias("empty_date"), F.lit(0).alias("unpadded_date"))
    per_key = e.unionByName(d).groupBy("key").agg(
        F.sum("e_rows").alias("e_rows"), F.sum("d_rows").alias("d_rows"),
        F.count_distinct("id").alias("ids"),
        F.sum("null_date").alias("null_date"), F.sum("empty_date").alias("empty_date"),
        F.sum("unpadded_date").alias("unpadded_date"))
    key = F.col("key")
    return per_key.agg(
        F.sum("e_rows").cast("long").alias("employee_records"),
        F.sum("ids").cast("long").alias("distinct_employee_ids"),
        F.coalesce(F.sum(F.when(key.isNull(), F.col("e_rows"))), F.lit(0)).cast("long").alias("null_dept_id"),
        F.coalesce(F.sum(F.when(key.isNotNull() & (F.col("d_rows") == 0), F.col("e_rows"))), F.lit(0))
        .cast("long").alias("unknown_dept_id"),
        F.sum("null_date").cast("long").alias("null_joining_date"),
        F.sum("empty_date").cast("long").alias("empty_joining_date"),
        F.sum("unpadded_date").cast("long").alias("unpadded_joining_date"),
        F.sum("d_rows").cast("long").alias("department_records"),
        F.count_if(F.col("d_rows") > 1).alias("duplicated_dept_ids"),
        F.count_if((F.col("d_rows") > 0) & (F.col("e_rows") == 0)).alias("unused_dept_ids"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (
        "employee_records", "distinct_employee_ids", "null_dept_id", "unknown_dept_id",
        "null_joining_date", "empty_joining_date", "unpadded_joining_date", "department_records",
        "duplicated_dept_ids", "unused_dept_ids")])


# ---------------------------------------------------------------------------------------
# Splits
# ---------------------------------------------------------------------------------------

SPLIT_PARTS = 3
SPLIT_SEED = 42


def employee_bucket_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee row with a repeatable, uniform bucket in 0..2 keyed by id."""
    return assign_buckets(read_employees(spark, tables_dir), SPLIT_PARTS, key="id", seed=SPLIT_SEED)


def employee_split_reunite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three disjoint parts of the employees, reunited; equal to the input as a bag."""
    parts = split(read_employees(spark, tables_dir), SPLIT_PARTS, key="id", seed=SPLIT_SEED)
    return union_all(parts)


def run_split(spark: SparkSession, employees_path: str, output_dir: str,
              parts: int = SPLIT_PARTS, seed: int = SPLIT_SEED) -> list[str]:
    """Write the parts in one pass, each to its own folder ``<output_dir>/bucket=<i>``.

    One scan feeds every part; each folder can be read or copied alone. Returns the
    folder paths, one per part (a part without rows has no folder).
    """
    employees = spark.read.parquet(employees_path).select(*EMPLOYEE_COLUMNS)
    assign_buckets(employees, parts, key="id", seed=seed).write.partitionBy("bucket").parquet(output_dir)
    return [f"{output_dir.rstrip('/')}/bucket={i}" for i in range(parts)]
