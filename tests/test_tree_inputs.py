"""Tests for feature encoding in tree model training and scoring, using synthetic accounts."""

import re

import pytest

from holdfast.learning import ensembles
from holdfast.learning.encoding import Encoding
from holdfast.operators.frames import create_local_df
from holdfast.schema import NULL_CATEGORY, RARE_CATEGORY

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


def test_wide_encoding_codegen_stays_under_jit_limit(spark, capsys):
    numeric_stats = {f"count_{i}": (1.0, 2.0, 3.0) for i in range(20)}
    category_freqs = {f"kind_{i}": dict.fromkeys("01234567", 1 / 8) for i in range(6)}
    columns = [f"nullif(id, {i}) AS {name}" for i, name in enumerate(numeric_stats)]
    columns += [
        f"string(nullif(id, {i})) AS {name}" for i, name in enumerate(category_freqs)
    ]
    accounts_df = spark.range(8).selectExpr(*columns).checkpoint()
    ensembles._with_features(
        accounts_df, Encoding(8, 0, numeric_stats, category_freqs)
    ).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


@pytest.mark.parametrize(
    ("variables", "columns"),
    [(["seats", "plan"], slice(5)), (["seats"], slice(1)), (["plan"], slice(1, 5))],
)
def test_encodes_nulls_and_rare_and_unseen_categories(spark, variables, columns):
    category_freqs = {
        "plan": {NULL_CATEGORY: 0.195, "basic": 0.4, "pro": 0.4, "trial": 0.005}
    }
    encoding = Encoding(200, 0, {"seats": (3.0, 5.0, 2.0)}, category_freqs)
    assert [indicator for _, indicator in encoding.columns] == [
        None,
        NULL_CATEGORY,
        RARE_CATEGORY,
        "basic",
        "pro",
    ]
    accounts_df = create_local_df(
        spark,
        [(7, "pro"), (None, None), (5, "trial"), (9, "unseen")],
        "seats int, plan string",
    )
    expected = [[1, 0, 0, 0, 1], [-1, 1, 0, 0, 0], [0, 0, 1, 0, 0], [2, 0, 0, 0, 0]]
    actual = ensembles._with_features(accounts_df, encoding.only(variables)).collect()
    assert [list(row.features) for row in actual] == [row[columns] for row in expected]
