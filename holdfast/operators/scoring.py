"""Scoring with a deployed linear model, with exact feature attributions.

The coefficients are inlined as literals in a single projection, so scoring needs no join, shuffle or Python UDF.
Only high-cardinality variables need a lookup join, to distinguish rare categories from unseen ones.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.functions import economics, wording
from holdfast.functions.cells import TRIM_CHARS
from holdfast.functions.sql import array_of, literal
from holdfast.learning.blocks import CategoryLookup, join_lookups
from holdfast.operators.frames import with_sql_columns
from holdfast.operators.ordering import ranked
from holdfast.schema import CATEGORY_INPUTS, ID, INPUTS, RARE_CATEGORY, VALUE


class RiskModel(Protocol):
    """Interface to a churn model of any family, for jobs that only need predicted probabilities."""

    version_modele: str

    def with_risk(self, inputs: DataFrame, name: str) -> DataFrame:
        """Add each account's churn probability as column ``name``."""


@dataclass(frozen=True)
class ModelTerm:
    """The coefficient of a numeric variable, or of one category (``modalite``) of a categorical variable."""

    variable: str
    modalite: str | None
    remplacement: float | None
    centre: float
    echelle: float | None
    coefficient: float

    @property
    def category(self) -> str | None:
        """The normalised (trimmed, lower-case) category key, if any."""
        return (
            None if self.modalite is None else self.modalite.strip(TRIM_CHARS).lower()
        )


@dataclass(frozen=True)
class ServedModel:
    """A calibrated linear model whose fields mirror a row of ``served_models``.

    Its SQL expressions reference the 18 inputs by name in the output of ``prepared``, with categories as lower-case
    keys. The rare categories of a high-cardinality (``crowded``) variable share one term. A category is rare if it
    has no term of its own but is listed in ``seen_table`` for the sample ``seen_as``.
    """

    version_modele: str
    date_entrainement: date
    base: float
    pente: float
    decalage: float
    termes: tuple[ModelTerm, ...]
    crowded: tuple[str, ...] = ()
    seen_table: str | None = None
    seen_as: int = 0

    @classmethod
    def from_record(cls, record: Mapping) -> "ServedModel":
        """Build a model from a table row or a JSON document."""
        return cls(
            record["version_modele"],
            date.fromisoformat(str(record["date_entrainement"])),
            record["base"],
            record["pente"],
            record["decalage"],
            tuple(ModelTerm(**term) for term in record["termes"]),
            tuple(record.get("crowded", ())),
            record.get("seen_table"),
            record.get("seen_as", 0),
        )

    def prepared(self, inputs: DataFrame) -> DataFrame:
        """Join the lookup columns that the scoring expressions need, one per high-cardinality variable."""
        return join_lookups(inputs, map(self._lookup, self.crowded))

    def contribution(self, variable: str) -> str:
        """Return SQL for a variable's contribution to the log-odds, relative to the average account; never null."""
        terms = [term for term in self.termes if term.variable == variable]
        if variable not in CATEGORY_INPUTS:
            (term,) = terms
            centred_expr = f"(coalesce(double({variable}), {literal(term.remplacement)}) - {literal(term.centre)})"
            return f"({literal(term.coefficient)} * {centred_expr} / {literal(term.echelle)})"
        baseline = -sum((term.coefficient * term.centre for term in terms), 0.0)
        category_contributions = defaultdict(lambda: baseline)
        for term in terms:
            category_contributions[term.category] += term.coefficient
        when_clauses = " ".join(
            f"WHEN {variable} <=> {literal(key)} THEN {literal(total)}"
            for key, total in category_contributions.items()
        )
        if variable in self.crowded:
            when_clauses += f" WHEN {self._was_seen(variable)} THEN {literal(category_contributions[RARE_CATEGORY])}"
        return f"CASE {when_clauses} ELSE {literal(baseline)} END" if terms else "0D"

    def log_odds(self) -> str:
        """Return SQL for the log-odds: the base value plus all contributions."""
        return f"({' + '.join([literal(self.base), *map(self.contribution, INPUTS)])})"

    def risk(self, log_odds: str | None = None) -> str:
        """Return SQL for the calibrated churn probability, from the inputs or from precomputed log-odds."""
        calibrated_log_odds = f"{literal(self.pente)} * {log_odds or self.log_odds()} + {literal(self.decalage)}"
        return f"(1D / (1D + exp(-({calibrated_log_odds}))))"

    def with_risk(self, inputs: DataFrame, name: str) -> DataFrame:
        """Add each account's churn probability as column ``name``."""
        scored_df = with_sql_columns(self.prepared(inputs), **{name: self.risk()})
        return scored_df.drop(
            *(self._lookup(variable).name for variable in self.crowded)
        )

    def spelling(self, variable: str, fallback: str) -> str:
        """Return SQL that maps a category key to the model's label, or to ``fallback`` for unseen categories."""
        labels = {
            term.category: term.modalite
            for term in self.termes
            if term.variable == variable and term.modalite
        }
        when_clauses = " ".join(
            f"WHEN {literal(key)} THEN {literal(label)}"
            for key, label in labels.items()
        )
        if variable in self.crowded:
            fallback = f"IF({self._was_seen(variable)}, {variable}, {fallback})"
        return (
            f"CASE {variable} {when_clauses} ELSE {fallback} END"
            if labels
            else fallback
        )

    def strongest(self, count: int = 3) -> str:
        """Return SQL for the row's ``count`` largest contributions; see ``top_contributions_expr``."""
        return top_contributions_expr(
            {name: self.contribution(name) for name in INPUTS}, count
        )

    def _lookup(self, variable: str) -> CategoryLookup:
        return CategoryLookup(self.seen_table, variable, variable)

    def _was_seen(self, variable: str) -> str:
        return f"array_contains({self._lookup(variable).name}, {self.seen_as})"


def top_contributions_expr(contributions: Mapping[str, str], count: int) -> str:
    """Return SQL for an array of the top ``variable``/``contribution`` structs by absolute value, ties by name."""
    factor_expr = "named_struct('weakness', -abs(amount), 'variable', name, 'contribution', amount)"
    amounts_expr = f"array({', '.join(contributions.values())})"
    factors_expr = f"zip_with({array_of(contributions)}, {amounts_expr}, (name, amount) -> {factor_expr})"
    return f"slice(sort_array({factors_expr}), 1, {count})"


def with_reasons(df: DataFrame) -> DataFrame:
    """Replace the ``strongest`` column with ``reasons`` (compact reason codes) and ``motif`` (readable text)."""
    code_expr = "concat(factor.variable, IF(factor.contribution > 0, '+', '-'))"
    phrase_expr = wording.reason("factor.variable", "factor.contribution > 0")
    return with_sql_columns(
        df,
        reasons=f"array_join(transform(strongest, factor -> {code_expr}), ',')",
        motif=f"array_join(transform(strongest, factor -> {phrase_expr}), ' ; ')",
    ).drop("strongest")


def explode_top_factors(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode the ``strongest`` column into rows of ``position``, ``variable``, ``contribution`` and ``phrase``."""
    phrase_expr = wording.reason("factor.variable", "factor.contribution > 0")
    factor_expr = f"struct(place + 1 AS position, factor.variable, factor.contribution, {phrase_expr} AS phrase)"
    return df.selectExpr(
        *keep, f"inline(transform(strongest, (factor, place) -> {factor_expr}))"
    )


def get_priority_order(value_expr: str) -> list:
    """Return the sort order shared by all contact lists: value descending, nulls last, ties broken by id."""
    return [F.expr(value_expr).desc_nulls_last(), F.col(ID)]


def filter_top_candidates(scores: pa.RecordBatch, count: int) -> pa.RecordBatch:
    """Keep the top ``count`` rows by ``proba`` times value, including ties. No other row can make the overall top."""
    if not 0 < count < scores.num_rows:
        return scores
    value_at_risk = (
        pc.multiply(scores["proba"], scores[VALUE]).fill_null(-np.inf).to_numpy()
    )
    return scores.filter(~(value_at_risk < np.partition(value_at_risk, -count)[-count]))


def with_priority_rank(
    scores: DataFrame,
    keys: Sequence[str],
    capacity: int = policy.CAPACITY,
    efficacy: str = economics.EFFICACY,
) -> DataFrame:
    """Add the expected value from ``proba_churn`` and lifetime value, its rank, and ``a_traiter`` (within capacity)."""
    valued_df = with_sql_columns(
        scores,
        valeur_esperee_eur=economics.expected_value("proba_churn", VALUE, efficacy),
    )
    return with_sql_columns(
        ranked(valued_df, get_priority_order("valeur_esperee_eur"), keys),
        a_traiter=f"rang <= {capacity}",
    )
