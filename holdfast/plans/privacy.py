"""PII detection and redaction for account managers' free-text comments."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions import cells, privacy
from holdfast.functions.sql import literal, stack_rows
from holdfast.operators.frames import aggregate, with_sql_columns, union_all
from holdfast.plans.portfolio import Portfolio
from holdfast.schema import COMMENT, ID, SOURCE

EXCERPT_LENGTH = 60


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of comments per delivery that contain an email address, phone number, name or URL."""
    comments_df = union_all(
        raw_df.select(SOURCE, COMMENT)
        for raw_df in Portfolio(spark, data_dir).deliveries()
    )
    counts_df = aggregate(
        comments_df,
        [SOURCE],
        comments=f"count_if({cells.present(COMMENT)})",
        **{
            pii_type: f"count_if({privacy.contains_pii(COMMENT, pii_type)})"
            for pii_type in privacy.PATTERNS
        },
    )
    unpivoted_df = counts_df.selectExpr(
        SOURCE,
        stack_rows(
            {pii_type: ("comments", pii_type) for pii_type in privacy.PATTERNS},
            "kind",
            "comments",
            "matches",
        ),
    )
    return with_sql_columns(unpivoted_df, share="try_divide(matches, comments)")


def comment_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's comment with PII masked, plus an excerpt that is safe to display."""
    return redacted(
        Portfolio(spark, data_dir).accounts().filter(f"{COMMENT} IS NOT NULL")
    )


def redacted(accounts_df: DataFrame) -> DataFrame:
    """Mask each PII type in turn in the full comment, truncating last so that no partial match leaks into the excerpt."""
    redacted_df = accounts_df.selectExpr(ID, f"{COMMENT} AS redacted", "0L AS masks")
    for pii_type in privacy.PATTERNS:
        split_df = with_sql_columns(
            redacted_df, pieces=privacy.split_on_pii("redacted", pii_type)
        )
        redacted_df = split_df.selectExpr(
            ID,
            f"array_join(pieces, {literal(privacy.MASK)}) AS redacted",
            "masks + size(pieces) - 1 AS masks",
        )
    return with_sql_columns(
        redacted_df,
        excerpt=f"concat(left(redacted, {EXCERPT_LENGTH}), IF(length(redacted) > {EXCERPT_LENGTH}, '…', ''))",
    )
