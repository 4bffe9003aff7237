"""Column lists and Spark schemas shared by the jobs.

The pull-request fact row is the unit of the whole library: one merged pull
request with its repository, approval count and head-commit check evidence.
Its twelve fields, in this order, are also the element type of a repository
document (one JSON file per repository).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve fields of a pull-request fact, in document and report order.
FACT_COLUMNS = [
    "repo_id",
    "repo_name",
    "repo_owner",
    "org_name",
    "pr_id",
    "pr_number",
    "title",
    "author",
    "merged_at",
    "approvers",
    "has_checks",
    "CHECKS_PASSED",
]

# The report adds the two verdict columns.
REPORT_COLUMNS = FACT_COLUMNS + ["passed_CR", "is_compliant"]

FACT_ELEMENT = T.StructType(
    [
        T.StructField("repo_id", T.LongType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("repo_owner", T.StringType()),
        T.StructField("org_name", T.StringType()),
        T.StructField("pr_id", T.LongType()),
        T.StructField("pr_number", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("merged_at", T.TimestampType()),
        T.StructField("approvers", T.IntegerType()),
        T.StructField("has_checks", T.BooleanType()),
        # Read as text: a JSON boolean becomes "true"/"false", and the
        # verdicts compare it as a string.
        T.StructField("CHECKS_PASSED", T.StringType()),
    ]
)

# One row of the report as stored.
REPORT_ROW = T.StructType(
    list(FACT_ELEMENT.fields)
    + [T.StructField("passed_CR", T.StringType()), T.StructField("is_compliant", T.StringType())]
)

# One repository document as stored in a JSON file.
DOCUMENT_BODY = T.StructType([T.StructField("pull_requests", T.ArrayType(FACT_ELEMENT))])

# Folder columns of the document layout org=<org>/repo=<repo>. Declared as
# strings so that a repository called "007" is not read as the number 7.
DOCUMENT_FILE = T.StructType(
    list(DOCUMENT_BODY.fields)
    + [T.StructField("org", T.StringType()), T.StructField("repo", T.StringType())]
)

# Response bodies of the hosting API, only the fields the jobs read.
REPOS_BODY = T.ArrayType(
    T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("owner", T.StructType([T.StructField("login", T.StringType())])),
        ]
    )
)

PULLS_BODY = T.ArrayType(
    T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("number", T.LongType()),
            T.StructField("state", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("user", T.StructType([T.StructField("login", T.StringType())])),
            T.StructField("merged_at", T.StringType()),
            T.StructField("head", T.StructType([T.StructField("sha", T.StringType())])),
        ]
    )
)

REVIEWS_BODY = T.ArrayType(
    T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("user", T.StructType([T.StructField("login", T.StringType())])),
            T.StructField("state", T.StringType()),
        ]
    )
)

# Elements of "statuses" are only counted, so they stay raw JSON text.
STATUS_BODY = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("statuses", T.ArrayType(T.StringType())),
    ]
)

# The request key of a stored API response.
RESPONSE_KEY = ["endpoint", "org_name", "repo_id", "pr_number", "head_sha", "page"]
