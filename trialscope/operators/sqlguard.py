"""Read-only gate for ad-hoc SQL texts, as a column-level audit job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions.text import WS, ustrip

# Statements that change data or schema, refused anywhere in a text.
FORBIDDEN_KEYWORDS = [
    "INSERT",
    "UPDATE",
    "DELETE",
    "DROP",
    "CREATE",
    "ALTER",
    "MERGE",
    "TRUNCATE",
    "GRANT",
    "REVOKE",
    "CALL",
    "EXPORT",
    "LOAD",
]
_FORBIDDEN = r"(?iU)\b(" + "|".join(FORBIDDEN_KEYWORDS) + r")\b"
_SELECT = r"(?iU)^(SELECT|WITH)\b"


def guard(submissions: DataFrame, text: str = "sql_text") -> DataFrame:
    """Add ``allowed``, ``reason`` and ``cleaned_sql`` to each submitted text.

    First failure wins: 'multiple statements', 'not a select', 'forbidden keyword'.
    """
    s = ustrip(F.col(text))
    body = F.expr("substr(__s, 1, length(__s) - 1)")
    staged = submissions.withColumn("__s", s)
    cleaned = F.when(F.col("__s").endswith(";"), F.regexp_replace(body, f"{WS}+$", "")).otherwise(F.col("__s"))
    staged = staged.withColumn("__c", cleaned)
    c = F.col("__c")
    reason = (
        F.when(c.contains(";"), F.lit("multiple statements"))
        .when(~c.rlike(_SELECT), F.lit("not a select"))
        .when(c.rlike(_FORBIDDEN), F.lit("forbidden keyword"))
    )
    out = staged.withColumn("reason", reason)
    return out.select(
        *[x for x in submissions.columns],
        F.col("reason").isNull().alias("allowed"),
        "reason",
        F.when(F.col("reason").isNull(), c).alias("cleaned_sql"),
    )
