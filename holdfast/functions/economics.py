"""SQL expressions for the value of contacting an account, given its churn risk and lifetime value."""

from holdfast import policy
from holdfast.functions.sql import literal

EFFICACY = literal(policy.EFFICACY)
CONTACT_COST = literal(policy.CONTACT_COST)


def expected_value(risk: str, lifetime_value: str, efficacy: str = EFFICACY) -> str:
    """Return the lifetime value that a contact is expected to save, or null if the lifetime value is null."""
    return f"({risk} * {lifetime_value} * {efficacy})"


def gain(
    risk: str, lifetime_value: str, efficacy: str = EFFICACY, cost: str = CONTACT_COST
) -> str:
    """Return the expected value minus the contact cost."""
    return f"({expected_value(risk, lifetime_value, efficacy)} - {cost})"


def break_even_risk(
    lifetime_value: str, efficacy: str = EFFICACY, cost: str = CONTACT_COST
) -> str:
    """Return the risk above which a contact is profitable, or null if the lifetime value is null or negative."""
    return f"IF({lifetime_value} >= 0, try_divide({cost}, {cost} + {efficacy} * {lifetime_value}), NULL)"


def profitable(
    risk: str, lifetime_value: str, efficacy: str = EFFICACY, cost: str = CONTACT_COST
) -> str:
    """Check whether the risk is strictly above the account's break-even risk. The result is never null."""
    return (
        f"coalesce({risk} > {break_even_risk(lifetime_value, efficacy, cost)}, false)"
    )


def risk_band(risk: str) -> str:
    """Map a risk to the band shown to account managers."""
    branches = (
        f"WHEN {risk} >= {literal(min_risk)} THEN {literal(name)}"
        for min_risk, name in policy.RISK_BANDS
    )
    return f"CASE {' '.join(branches)} END"
