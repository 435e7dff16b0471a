"""Account screening: adults, age as text, e-mails, approval status, and a quality profile.

Every output is a projection or filter of the unfiltered account list, so each is one
narrow scan with no shuffle; the screening job writes four outputs, each recomputed
from the (pruned) scan rather than from a shared cached copy.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.custom import BatchProcessor, process_batches, scalar_function
from tidewater.sources.files import TABLE_SCHEMAS, read_parquet, read_table, read_text_lines, write_parquet
from tidewater.sources.literal import rows_as_json

ACCOUNT_COLUMNS = ["account_id", "name", "age", "gender", "email", "is_active"]
ADULT_AGE = 18


def read_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "accounts").select(*ACCOUNT_COLUMNS)


def status(is_active: Column | str = "is_active") -> Column:
    """``approved`` when the flag is true; ``rejected`` when it is false or null."""
    flag = F.col(is_active) if isinstance(is_active, str) else is_active
    return F.when(flag, F.lit("approved")).otherwise(F.lit("rejected"))


def adults(accounts: DataFrame) -> DataFrame:
    """Rows whose age is at least 18; a null age is not adult."""
    return accounts.filter(F.col("age") >= ADULT_AGE)


def age_as_text(accounts: DataFrame) -> DataFrame:
    """The same rows with age replaced by its decimal text."""
    return accounts.withColumn("age", F.col("age").cast("string"))


def emails(accounts: DataFrame) -> DataFrame:
    return accounts.select("email")


def with_status(accounts: DataFrame) -> DataFrame:
    return accounts.withColumn("status", status())


def nested_status(accounts: DataFrame) -> DataFrame:
    """The whole account as a struct beside its status."""
    return accounts.select(F.struct(*[F.col(c) for c in accounts.columns]).alias("account"),
                           status().alias("status"))


def account_adults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account rows aged 18 or more."""
    return adults(read_accounts(spark, tables_dir))


def account_age_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account rows with age as decimal text."""
    return age_as_text(read_accounts(spark, tables_dir))


def account_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The e-mail field of every account row, as stored."""
    return emails(read_accounts(spark, tables_dir))


def account_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account row with its approval status as an added flat field."""
    return with_status(read_accounts(spark, tables_dir))


def account_status_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account nested as one record beside its status."""
    return nested_status(read_accounts(spark, tables_dir))


def account_rows_as_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account row as one JSON line."""
    return rows_as_json(read_accounts(spark, tables_dir))


def account_status_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accounts per gender value (as stored) and status."""
    accounts = read_accounts(spark, tables_dir)
    return (accounts.select("gender", status().alias("status"), "account_id").distinct()
            .groupBy("gender", "status").agg(F.count(F.lit(1)).alias("accounts")))


def account_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile: copies, missing fields, implausible ages, malformed e-mails."""
    accounts = read_accounts(spark, tables_dir)
    email = F.col("email")
    report = accounts.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("account_id").alias("distinct_accounts"),
        F.count_if(F.col("age").isNull()).alias("null_age"),
        F.count_if((F.col("age") < 0) | (F.col("age") > 120)).alias("implausible_age"),
        F.count_if(F.col("is_active").isNull()).alias("null_is_active"),
        F.count_if(email.isNull()).alias("null_email"),
        F.count_if(~email.contains("@")).alias("email_without_at"),
        F.count_if(email != F.lower(F.regexp_replace(email, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", ""))).alias("email_not_normalized"),
    )
    return report.select(
        "records", "distinct_accounts",
        (F.col("records") - F.col("distinct_accounts")).alias("repeated_records"),
        "null_age", "implausible_age", "null_is_active", "null_email", "email_without_at",
        "email_not_normalized")


class StatusProcessor(BatchProcessor):
    """Row processor adding the status column to each Arrow batch of accounts.

    The hooks count batches; that count is a side effect and varies with partitioning.
    """

    def __init__(self):
        self.batches_started = 0
        self.batches_finished = 0

    def start_batch(self) -> None:
        self.batches_started += 1

    def process(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        active = pc.fill_null(batch.column("is_active"), False)
        labels = pc.if_else(active, pa.scalar("approved"), pa.scalar("rejected"))
        return pa.RecordBatch.from_arrays(list(batch.columns) + [labels],
                                          names=list(batch.schema.names) + ["status"])

    def finish_batch(self) -> None:
        self.batches_finished += 1


def account_status_row_processor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account status computed by user code over row batches with start and finish hooks."""
    accounts = read_accounts(spark, tables_dir)
    schema = ", ".join(f"{n} {t}" for n, t in accounts.dtypes) + ", status string"
    return process_batches(accounts, StatusProcessor, schema)


def account_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status output of the screening job (the other three are projections of the same input)."""
    return account_status(spark, tables_dir)


def run_screening(spark: SparkSession, accounts_path: str, adults_path: str, age_text_path: str,
                  emails_path: str, status_path: str) -> DataFrame:
    """Write the four screening outputs, each from the unfiltered input; return the status output."""
    accounts = spark.read.parquet(accounts_path).select(*ACCOUNT_COLUMNS)
    write_parquet(adults(accounts), adults_path)
    write_parquet(age_as_text(accounts), age_text_path)
    write_parquet(emails(accounts), emails_path)
    write_parquet(with_status(accounts), status_path)
    return spark.read.parquet(status_path)


# Characters with the Unicode property White_Space.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def plain_name(name: str) -> str:
    """A name in lower case, with single spaces between its parts and none around it."""
    return re.sub(f"[{WHITE_SPACE}]+", " ", name).strip(" ").lower()


def duplicate_candidates(accounts: DataFrame, normalize: Callable[[str], str] = plain_name) -> DataFrame:
    """Groups of accounts with the same age and the same name after ``normalize``, and the id to keep.

    Accounts without a name or an age are in no group. The smallest id of a group is the one to keep.
    """
    def normalized(names: pd.Series) -> pd.Series:
        return names.map(normalize)

    named = accounts.filter("name is not null and age is not null").select("account_id", "name", "age")
    keyed = named.select("account_id", "age", scalar_function(normalized, "string")("name").alias("name_key"))
    groups = keyed.groupBy("name_key", "age").agg(F.array_sort(F.collect_set("account_id")).alias("account_ids"))
    return groups.filter(F.size("account_ids") > 1).select(
        "name_key", "age", "account_ids", F.col("account_ids")[0].alias("keep_account_id"))


def account_duplicate_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that may belong to one person: same age, and same name but for case and spaces."""
    return duplicate_candidates(read_accounts(spark, tables_dir))


def parse_account_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type JSON lines (column ``value``) whose fields differ in presence, type and nesting.

    Returns the accounts and the quarantine. A good line is one JSON object whose ``age`` is a whole
    number, the text of one, or missing; ``email`` may stand inside ``contact``. Other fields are ignored and
    missing ones are null. The quarantine keeps each other line whole, with the ``reason``.
    """
    # In brackets, text after the object is an error or a second element.
    read = F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]")))

    def field(path: str, kind: str) -> Column:
        return F.try_variant_get("parsed", f"$[0]{path}", kind)

    age = field(".age", "string")
    reason = F.when(F.coalesce(~F.schema_of_variant(field("", "variant")).startswith("OBJECT"), F.lit(True))
                    | F.try_variant_get("parsed", "$[1]", "variant").isNotNull(), "not one JSON object").when(
        ~age.rlike(r"\A[+-]?[0-9]+\z") | (age.isNotNull() & age.try_cast("long").isNull()), "age is not a whole number")
    tagged = lines.select("value", read.alias("parsed")).withColumn("reason", reason)
    good = tagged.filter("reason is null").select(
        field(".account_id", "long").alias("account_id"), field(".name", "string").alias("name"),
        age.try_cast("long").alias("age"), field(".gender", "string").alias("gender"),
        F.coalesce(field(".email", "string"), field(".contact.email", "string")).alias("email"),
        field(".is_active", "boolean").alias("is_active"))
    return good, tagged.filter("reason is not null").select("value", "reason")


def run_json_ingest(spark: SparkSession, pattern: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Load files of JSON lines into a typed account table, bad lines into a quarantine; return the table read back."""
    good, bad = parse_account_lines(read_text_lines(spark, pattern))
    write_parquet(good, table_path)
    write_parquet(bad, quarantine_path)
    return read_parquet(spark, table_path, TABLE_SCHEMAS["accounts"])
