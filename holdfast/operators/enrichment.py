"""Enrichment of cleaned accounts with catalogue attributes, imputed values and usage ratios."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.errors import DataError
from holdfast.functions import cells
from holdfast.functions.sql import quote_identifier
from holdfast.operators.frames import broadcast_if_small, with_sql_columns
from holdfast.schema import ADOPTION, CATALOGUE_KINDS, INPUTS, PRICE, REVENUE

_PLAN_KEY = "_plan"


@dataclass(frozen=True)
class ImputationRule:
    """Deterministic rule that fills a null in ``column`` from other columns of the same row."""

    column: str
    ingredients: tuple[str, ...]
    value: str

    def applies_to(self, df: DataFrame) -> bool:
        """Return whether the DataFrame has the target column and all source columns."""
        return {self.column, *self.ingredients} <= set(df.columns)


IMPUTATION_RULES = (
    # Multiply as decimals so that half cents are represented exactly and round to even.
    ImputationRule(
        REVENUE,
        ("sieges_souscrits", PRICE),
        f"double(bround(CAST(sieges_souscrits AS decimal(19, 0)) * try_cast({PRICE} AS decimal(18, 8)), 2))",
    ),
    ImputationRule(
        ADOPTION,
        ("utilisateurs_actifs", "sieges_souscrits"),
        "IF(sieges_souscrits > 0, bround(100D * utilisateurs_actifs / sieges_souscrits, 1), NULL)",
    ),
)
_RECEIVED_COLUMNS = {
    rule.column: f"received_{rule.column}" for rule in IMPUTATION_RULES
}
INPUTS_AND_RECEIVED = (*INPUTS, *_RECEIVED_COLUMNS.values())

# Per-user ratios are 0 rather than null for accounts with no active users: there is no usage, so nothing is missing.
USAGE_RATIOS = {
    "compte_sans_utilisateur_actif": "int(utilisateurs_actifs = 0)",
    "taux_activation": "try_divide(utilisateurs_actifs, sieges_souscrits)",
    "taux_couverture_fonc": "try_divide(fonctionnalites_utilisees, fonctionnalites_total)",
    "usage_par_actif": "IF(utilisateurs_actifs = 0, 0D, try_divide(heures_usage_30j, utilisateurs_actifs))",
    "tickets_par_actif": "IF(utilisateurs_actifs = 0, 0D, try_divide(tickets_support_90j, utilisateurs_actifs))",
}


def build_price_lookup(catalogue_df: DataFrame) -> DataFrame:
    """Build a lookup of each plan's price per seat from a raw catalogue, for use with ``with_plan_columns``."""
    return _build_plan_lookup(catalogue_df, {PRICE: "decimal"})


def plan_attributes(catalogue_df: DataFrame) -> DataFrame:
    """Build a lookup of all plan attributes from a raw catalogue, for use with ``with_plan_columns``.

    A column is cast to a numeric type only if no value is lost. Its declared type is tried first, then
    decimal, and otherwise it stays text. Undeclared columns are tried as integers first.
    """
    fallback_types = ["integer", "decimal", "text"]
    candidates = [
        (name, dtype)
        for name in catalogue_df.columns
        if name != "plan"
        for dtype in fallback_types[
            fallback_types.index(CATALOGUE_KINDS.get(name, "integer")) :
        ]
    ]
    failure_exprs = (
        cells.lost(quote_identifier(name), cells.read(quote_identifier(name), dtype))
        for name, dtype in candidates
    )
    failure_counts = catalogue_df.selectExpr(
        *(f"count_if({expr})" for expr in failure_exprs)
    ).first()
    column_types: dict[str, str] = {}
    for (name, dtype), count in zip(candidates, failure_counts, strict=True):
        if count == 0:
            column_types.setdefault(name, dtype)
    return _build_plan_lookup(catalogue_df, column_types)


def with_plan_columns(df: DataFrame, plans_df: DataFrame) -> DataFrame:
    """Left join the plan lookup, preserving the row count. Null or unknown plans get null attributes."""
    return df.join(plans_df, F.lower("plan") == F.col(_PLAN_KEY), "left").drop(
        _PLAN_KEY
    )


def get_received_column(column: str) -> str:
    """Return the name of the column that holds a variable's original value in ``impute_by_rules`` output."""
    return _RECEIVED_COLUMNS.get(column, column)


def impute_by_rules(df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Fill nulls using the applicable imputation rules. Shared by training, batch scoring and requests."""
    priced_df = with_plan_columns(df.drop(PRICE), prices_df)
    rules = [rule for rule in IMPUTATION_RULES if rule.applies_to(priced_df)]
    fill_exprs = {
        rule.column: f"coalesce({rule.column}, {rule.value})" for rule in rules
    }
    return with_sql_columns(
        priced_df,
        **fill_exprs,
        **{get_received_column(rule.column): rule.column for rule in rules},
    ).drop(PRICE)


def with_usage_ratios(df: DataFrame) -> DataFrame:
    """Add the five derived usage columns."""
    return with_sql_columns(df, **USAGE_RATIOS)


def _build_plan_lookup(
    catalogue_df: DataFrame, column_types: dict[str, str]
) -> DataFrame:
    """Build a typed lookup keyed by plan. Duplicate plans are rejected, as they would fan out the join."""
    join_key = cells.category("plan")
    cast_exprs = (
        f"{cells.read(quote_identifier(name), dtype)} AS {quote_identifier(name)}"
        for name, dtype in column_types.items()
    )
    plans_df = broadcast_if_small(
        catalogue_df.selectExpr(
            f"{join_key} AS {_PLAN_KEY}",
            *cast_exprs,
            f"count({join_key}) OVER (PARTITION BY {join_key}) AS _times",
        )
    )
    if duplicate := plans_df.filter("_times > 1").first():
        raise DataError(f"the catalogue repeats plans, such as {duplicate[_PLAN_KEY]}")
    return plans_df.drop("_times")
