"""Select accounts to contact by applying the contact rule, capacity limit, cooldown and control group assignment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.functions import economics
from holdfast.functions.sql import literal
from holdfast.operators.frames import aggregate, broadcast_if_small, with_sql_columns
from holdfast.operators.ordering import top_n_per_group, ranked
from holdfast.operators.quantiles import compute_quantiles, get_quantile_levels
from holdfast.operators.scoring import get_priority_order
from holdfast.schema import ID, MONTH, VALUE

CONTROL_SEED = f"(year({MONTH}) * 100 + month({MONTH}))"


def with_contact_rule(
    scores_df: DataFrame, capacity: int = policy.CAPACITY
) -> DataFrame:
    """Rank rows by expected value and flag those that are profitable and within capacity as ``treated``.

    Requires ``proba`` and a lifetime value.
    """
    economics_df = with_sql_columns(
        scores_df,
        expected_value=economics.expected_value("proba", VALUE),
        net_value=economics.gain("proba", VALUE),
        threshold=economics.break_even_risk(VALUE),
        profitable=economics.profitable("proba", VALUE),
    )
    return with_sql_columns(
        ranked(economics_df, get_priority_order("expected_value")),
        treated=f"profitable AND rang <= {capacity}",
    )


def with_protocol_flag(scores_df: DataFrame) -> DataFrame:
    """Add ``protocol``, true when ``proba`` is at or above its 0.9 quantile, so tied rows get the same flag."""
    (threshold,) = compute_quantiles(
        scores_df, ["proba"], [get_quantile_levels(10)[9]]
    ).get("proba", [None])
    return with_sql_columns(scores_df, protocol=f"proba >= {literal(threshold)}")


def with_business_flag(
    scores_df: DataFrame, capacity: int = policy.CAPACITY
) -> DataFrame:
    """Add ``business``, true when the contact rule treats the account. Only the top ``capacity`` rows are ranked."""
    top_df = top_n_per_group(
        scores_df,
        get_priority_order(economics.expected_value("proba", VALUE)),
        capacity,
    )
    treated_df = top_df.filter(economics.profitable("proba", VALUE)).selectExpr(
        ID, "true AS business"
    )
    return scores_df.join(broadcast_if_small(treated_df), ID, "left").fillna(
        {"business": False}
    )


def with_cooldown(accounts_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add each batch account's latest prior contact and the ``held_back`` cooldown flag. Requires ``gain_eur``.

    The history is first deduplicated to the latest contact per account and month, which is safe because
    contact lists are dated the first of the month. This bounds each account's collected array by the
    number of months, however many history rows it has.
    """
    contact_expr = "struct(date_contact AS day, nvl(evenement_critique, false) AS critical, gain_au_contact_eur AS gain)"
    contacts_df = with_sql_columns(
        history_df.dropna(subset=[ID, "date_contact"]),
        month="trunc(date_contact, 'month')",
    )
    monthly_df = aggregate(contacts_df, [ID, "month"], contact=f"max({contact_expr})")
    joined_df = accounts_df.join(
        aggregate(monthly_df, [ID], contacts="collect_list(contact)"), ID, "left"
    )
    last_contact_df = with_sql_columns(
        joined_df, last=f"array_max(filter(contacts, contact -> contact.day < {MONTH}))"
    )
    flagged_df = last_contact_df.selectExpr(
        *accounts_df.columns,
        "last.day AS dernier_contact",
        "last.gain AS gain_au_contact_eur",
        "last.critical AS evenement_critique",
        f"nvl(last.day > add_months({MONTH}, -{policy.COOLDOWN_MONTHS}), false) AS recent",
        f"nvl(gain_eur > {literal(policy.REENTRY_GAIN_FACTOR)} * last.gain, false) AS gain_rose",
    )
    return with_sql_columns(
        flagged_df, held_back="recent AND NOT gain_rose AND NOT evenement_critique"
    )


def with_contact_selection(
    accounts_df: DataFrame, capacity: int = policy.CAPACITY
) -> DataFrame:
    """Add ``rang``, ``statut`` and ``temoin`` to batch accounts that have churn risk, gain and cooldown columns.

    Enough accounts are selected to fill the capacity after the control group is held out. The capacity
    scales down proportionally for small batches. Sampling is seeded by the month, so reruns are deterministic.
    """
    full_batch_size = policy.FULL_CAPACITY_ACCOUNTS
    control_share = policy.CONTROL_SHARE
    ranked_df = ranked(
        accounts_df, get_priority_order("gain_eur"), [MONTH], size="accounts"
    )
    flagged_df = with_sql_columns(
        ranked_df, profitable=economics.profitable("proba_churn", VALUE)
    )

    eligible_df = flagged_df.filter("profitable AND NOT held_back").select(
        MONTH, ID, "rang", "accounts"
    )
    quota_expr = f"bround(bround({capacity} * least(accounts, {full_batch_size}) / {full_batch_size}) / (1 - {control_share}))"
    selected_df = top_n_per_group(
        eligible_df, ["rang"], round(capacity / (1 - control_share)), [MONTH], "turn"
    ).filter(f"turn <= {quota_expr}")
    batch_window = Window.partitionBy(MONTH)
    random_rank = F.row_number().over(
        batch_window.orderBy(F.expr(f"xxhash64('control', {CONTROL_SEED}, {ID})"), ID)
    )
    randomised_df = selected_df.withColumns(
        {"lot": random_rank, "selected": F.count("*").over(batch_window)}
    )
    assignments_df = randomised_df.selectExpr(
        MONTH, ID, f"lot <= bround(selected * {control_share}) AS temoin"
    )

    return with_sql_columns(
        flagged_df.join(broadcast_if_small(assignments_df), [MONTH, ID], "left"),
        statut="CASE WHEN NOT profitable THEN 'none' WHEN held_back THEN 'cooldown'"
        " WHEN temoin IS NOT NULL THEN 'selected' ELSE 'reserve' END",
        temoin="nvl(temoin, false)",
    ).drop("accounts", "profitable")
