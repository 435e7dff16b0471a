"""End-to-end jobs and named queries.

* ``accounts``  account screening (adults, age as text, e-mails, status) and profiles
* ``employees`` department lookups under explicit match policies, per-department
  aggregates, cogroups, user aggregates and group functions, quarantine, splits
* ``flights``   typed ingestion of the feed, the altitude job, route and airline
  analytics, quality profile, dedup, upsert merge, graph search over routes
* ``text``      tokenizers applied to lines, word counts, line metrics, file jobs

Each named query is a function ``(spark, tables_dir) -> DataFrame`` reading the tables it
needs from ``tables_dir``; ``run_*`` functions are the file jobs with explicit paths. The
``*_sql`` modules beside them state each query's result as DuckDB SQL, used as checks.
"""
