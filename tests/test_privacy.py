"""Test PII redaction. All addresses, numbers and names are synthetic."""

import random
import re

from holdfast.functions.privacy import MASK
from holdfast.operators.frames import create_local_df
from holdfast.plans.privacy import redacted
from tests.support import collect_by_key

# Simple reference patterns for the four PII types: email address, phone number, name and URL.
REFERENCE_PII_PATTERNS = (
    r"[\w.\-]+@[\w.\-]+\.\w{2,}",
    r"(?:\+33|0)\s?[1-9](?:[\s.\-]?\d{2}){4}",
    r"\b(?:M\.|Mme|Monsieur|Madame)\s+[A-ZÀ-Ý][a-zà-ÿ]+",
    r"https?://\S+",
)
TEXT_FRAGMENTS = (
    "zoé",
    "@",
    "exemple.test",
    ".",
    "-",
    " ",
    "\n",
    " ",
    "06",
    "+33 1",
    " 12 34",
    "Mme ",
    "M.",
    "Éloi",
    "http://",
    "🙂",
)


def redact_comments(spark, comments):
    df = create_local_df(
        spark,
        [(comment, comment) for comment in comments],
        "client_id string, commentaire_csm string",
    )
    return collect_by_key(redacted(df))


def test_redaction_matches_reference_regexes(spark):
    rng = random.Random(3)
    comments = {
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 14))) for _ in range(8000)
    }
    for comment, row in redact_comments(spark, comments).items():
        expected, mask_count = comment, 0
        for pattern in REFERENCE_PII_PATTERNS:
            expected, count = re.subn(pattern, MASK, expected)
            mask_count += count
        assert (row["redacted"], row["masks"]) == (expected, mask_count)


def test_redacts_pii_at_end_of_long_comment(spark):
    (row,) = redact_comments(spark, ["x" * 300_000 + " @ zoé@exemple.test"]).values()
    assert row["redacted"].endswith(f"x @ {MASK}")


def test_excerpt_is_truncated_at_code_point_boundary_after_redaction(spark):
    (row,) = redact_comments(spark, ["🙂" * 57 + " zoé@exemple.test"]).values()
    assert row["excerpt"] == "🙂" * 57 + " [m…"
