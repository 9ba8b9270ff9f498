"""Contact decisions from churn risk: expected value, break-even thresholds and sensitivity analysis."""

from pyspark.sql import DataFrame, SparkSession

from holdfast import policy
from holdfast.errors import DataError
from holdfast.functions import economics
from holdfast.functions.sql import literal, stack_rows
from holdfast.operators import contacts
from holdfast.operators.frames import aggregate, with_sql_columns
from holdfast.operators.ordering import top_n_per_group
from holdfast.operators.quantiles import compute_quantiles, get_quantile_levels
from holdfast.operators.scoring import get_priority_order, with_priority_rank
from holdfast.plans.lifetime_value import with_final_value
from holdfast.plans.portfolio import Portfolio
from holdfast.schema import ID, LABEL, MONTH, VALUE
from holdfast.sources.folders import Folder, resolve_output_folder
from holdfast.sources.stored_tables import write_table

EFFICACY_SCENARIOS = (15, 25, 40)
COST_SCENARIOS = (70, 100, 130)
_THRESHOLD_PERCENTILES = {
    "min": 0,
    "p05": 5,
    "p25": 25,
    "p50": 50,
    "p75": 75,
    "p95": 95,
    "max": 100,
}


def expected_value_ranking(
    spark: SparkSession, data_dir: str, *, capacity: int = policy.CAPACITY
) -> DataFrame:
    """Rank all scored accounts by the expected value of a contact, and flag the profitable ones within capacity."""
    scores_df = (
        Portfolio(spark, data_dir).table("scored_accounts").select(ID, "proba", VALUE)
    )
    return contacts.with_contact_rule(scores_df, capacity).drop("proba", VALUE)


def external_value_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    registry: str | None = None,
    capacity: int = policy.CAPACITY,
) -> DataFrame:
    """Rank each batch using the finance team's account values, joined on id, instead of the batch's own.

    Accounts with a missing or duplicate value rank last, or raise ``DataError`` if ``strict`` is set.
    """
    portfolio = Portfolio(spark, data_dir, registry)
    risks_df = (
        portfolio.risk_model()
        .with_risk(portfolio.batch_inputs(), "proba_churn")
        .select(MONTH, ID, "proba_churn")
    )
    values_df = aggregate(
        portfolio.table("account_values"),
        [ID],
        value_status="IF(count(*) = 1, 'ok', 'repeated')",
        **{VALUE: f"IF(count(*) = 1, max({VALUE}), NULL)"},
    )
    ranked_df = with_priority_rank(
        risks_df.join(values_df, ID, "left").fillna({"value_status": "absent"}),
        [MONTH],
        capacity,
    )
    if strict:
        missing_count, duplicate_count = ranked_df.selectExpr(
            "count_if(value_status = 'absent')", "count_if(value_status = 'repeated')"
        ).first()
        if missing_count or duplicate_count:
            raise DataError(
                f"{missing_count} batch accounts have no value and {duplicate_count} have several"
            )
    return ranked_df.selectExpr(
        MONTH,
        ID,
        "value_status",
        f"{VALUE} AS external_value",
        "proba_churn",
        "valeur_esperee_eur AS expected_value",
        "rang",
        "a_traiter",
    )


def economic_sensitivity(
    spark: SparkSession, data_dir: str, *, capacity: int = policy.CAPACITY
) -> DataFrame:
    """Compute the profitable share and the contact list's value under each efficacy and contact cost scenario.

    Neither assumption affects the ranking, so the same list is reused for all nine scenarios.
    """
    scores_df = (
        Portfolio(spark, data_dir).table("scored_accounts").select(ID, "proba", VALUE)
    )
    top_accounts_df = top_n_per_group(
        scores_df, get_priority_order(f"proba * {VALUE}"), capacity
    )

    def build_scenario_exprs(efficacy_pct: int, cost_pct: int) -> dict[str, str]:
        efficacy = literal(efficacy_pct / 100)
        cost = literal(policy.CONTACT_COST * cost_pct / 100)
        is_profitable = economics.profitable("proba", VALUE, efficacy, cost)
        is_treated = f"rang IS NOT NULL AND {is_profitable}"
        expected_value = economics.expected_value("proba", VALUE, efficacy)
        return {
            "efficacy_pct": str(efficacy_pct),
            "cost_pct": str(cost_pct),
            "profitable": f"count_if(rang IS NULL AND {is_profitable})",
            "profitable_share": f"avg(int({is_profitable})) FILTER (WHERE rang IS NULL)",
            "listed": "count(rang)",
            "list_expected_value": f"nvl(sum(IF(rang IS NULL, 0D, {expected_value})), 0D)",
            "treated": f"count_if({is_treated})",
            "treated_net_value": f"nvl(sum(IF({is_treated}, {economics.gain('proba', VALUE, efficacy, cost)}, 0D)), 0D)",
            "common_with_first": "count(rang)",
        }

    scenarios = [
        build_scenario_exprs(efficacy, cost)
        for efficacy in EFFICACY_SCENARIOS
        for cost in COST_SCENARIOS
    ]
    stack_expr = stack_rows(
        {str(index): list(exprs.values()) for index, exprs in enumerate(scenarios)},
        "scenario",
        *scenarios[0],
    )
    return (
        scores_df.unionByName(top_accounts_df, allowMissingColumns=True)
        .selectExpr(stack_expr)
        .drop("scenario")
    )


def decision_rule_report(
    spark: SparkSession,
    data_dir: str,
    *,
    efficacy: float = policy.EFFICACY,
    contact_cost: float = policy.CONTACT_COST,
    capacity: int = policy.CAPACITY,
    value_model: str | None = None,
    registry: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Evaluate the contact rule on the labelled portfolio: break-even thresholds, coverage and net value.

    Accounts without a positive value are excluded from the rule, unless ``value_model`` points to the registry of
    a saved lifetime-value model that can estimate one. Writes the report and every account's threshold.
    """
    portfolio = Portfolio(spark, data_dir, registry)
    folder = resolve_output_folder(spark, output, "decision_rule_report")
    efficacy_and_cost = literal(float(efficacy)), literal(float(contact_cost))
    accounts_df = portfolio.risk_model().with_risk(portfolio.labelled_inputs(), "risk")
    if value_model:
        valued_df = with_final_value(
            accounts_df, Folder(spark, str(value_model)), [ID, LABEL, "risk"]
        )
        accounts_df = with_sql_columns(valued_df, **{VALUE: "final_value"})
    threshold_expr = f"IF({VALUE} > 0, {economics.break_even_risk(VALUE, *efficacy_and_cost)}, NULL) AS threshold"
    thresholds_df = write_table(
        folder / "thresholds",
        accounts_df.selectExpr(ID, LABEL, "risk AS proba", VALUE, threshold_expr),
    )

    levels = [
        get_quantile_levels(100)[percent] for percent in _THRESHOLD_PERCENTILES.values()
    ]
    quantiles = compute_quantiles(thresholds_df, ["threshold"], levels).get(
        "threshold", [None] * len(levels)
    )
    quantile_exprs = {
        f"threshold_{name}": f"double({literal(value)})"
        for name, value in zip(_THRESHOLD_PERCENTILES, quantiles, strict=True)
    }
    top_accounts_df = top_n_per_group(
        thresholds_df.filter("threshold IS NOT NULL"),
        get_priority_order(f"proba * {VALUE}"),
        capacity,
    )
    treated_count, net_value, treated_churn_rate = (
        top_accounts_df.filter("proba > threshold")
        .selectExpr(
            "count(*)",
            f"nvl(sum({economics.gain('proba', VALUE, *efficacy_and_cost)}), 0D)",
            f"avg({LABEL})",
        )
        .first()
    )
    report_df = aggregate(
        thresholds_df,
        [],
        accounts="count(*)",
        churn_rate=f"avg({LABEL})",
        unvalued="count_if(threshold IS NULL)",
        **quantile_exprs,
        threshold_ratio=f"try_divide({quantile_exprs['threshold_p95']}, {quantile_exprs['threshold_p05']})",
        profitable="count_if(proba > threshold)",
        treated=f"{treated_count}L",
        treated_net_value=literal(net_value),
        treated_churn_rate=f"double({literal(treated_churn_rate)})",
    )
    return folder.write_report(
        "decision_rule",
        report_df,
        efficacy=efficacy,
        contact_cost=contact_cost,
        capacity=capacity,
    )
