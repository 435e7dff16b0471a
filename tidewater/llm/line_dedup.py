"""Line deduplication over overlapping windows of three lines.

Every three consecutive lines are hashed to 128 bits; a mark before the first and after the last line counts as
one, so texts of one or two lines have windows too. Of the places where a window occurs, the first
(lowest document, then position) stays; the lines that later ones cover are removed, each once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import as_record, from_record

WINDOW = 3
#: Stands before the first and after the last line; no line holds a line break.
EDGE = "\n"


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace ``text`` by what remains of it and add ``n_lines`` and ``n_removed``.

    Windows of blank lines only don't count. A repeated line stays if its neighbours differ. Rows
    equal in key and text are one document and share its result. A null text stays null, without
    lines. A row without a key comes before all others. No rows give no rows.
    """
    ids = {"by_key": F.xxhash64(key), "by_text": F.xxhash64(text)}
    edge = F.array(F.lit(EDGE))
    lines = docs.filter(F.col(text).isNotNull()).select(
        F.col(key).alias("key"), *[h.alias(n) for n, h in ids.items()], F.concat(edge, F.split(text, "\n"), edge).alias("lines"))
    at = F.col("at")
    window = [F.get("lines", at + i) for i in range(WINDOW)]
    windows = (lines.select("*", F.explode(F.sequence(F.lit(0), F.size("lines") - WINDOW)).alias("at"))
               .filter(F.concat(*window).rlike(r"[^\x20\x09-\x0D]"))
               .select(F.struct(F.xxhash64(*window), F.xxhash64(F.lit(1), *window)).alias("window"), F.struct("key", "by_text", "at", "by_key").alias("place")))
    repeated = windows.groupBy("window").agg(F.min("place").alias("first"), F.max("place").alias("last")).filter("first <> last")
    later = windows.join(repeated.select("window", "first"), "window").filter(~F.col("place").eqNullSafe(F.col("first")))
    covered = later.groupBy("place.by_key", "place.by_text").agg(F.collect_set("place.at").alias("starts"))
    # The mark in front shifts each line by one place.
    covered = covered.select("by_key", "by_text", F.array_distinct(F.flatten(F.transform(
        "starts", lambda p: F.sequence(p - 1, p + WINDOW - 2)))).alias("covered"))
    rows = as_record(docs, body=F.col(text), **ids).join(covered, ["by_key", "by_text"], "left")
    split = F.split("body", "\n")
    # The inner function gets lines and places as values, so that they are made once for a text and not for each line.
    left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), "covered")
    kept = F.get(F.transform(F.array(F.struct(split.alias("lines"), left.alias("left"))), lambda t: F.struct(
        F.array_join(F.transform(t["left"], lambda i: t["lines"][i]), "\n").alias("text"),
        (F.size(t["lines"]) - F.size(t["left"])).alias("n_removed"))), 0)
    rows = rows.withColumn("rest", F.when(F.col("covered").isNotNull() & F.col("body").isNotNull(), kept))
    return from_record(rows, **{
        text: F.coalesce("rest.text", "body"),
        "n_lines": F.when(F.col("body").isNull(), 0).otherwise(F.size(split)).cast("long"),
        "n_removed": F.coalesce("rest.n_removed", F.lit(0)).cast("long")})
