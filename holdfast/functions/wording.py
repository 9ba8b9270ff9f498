"""French phrases that explain a churn risk score to account managers."""

from holdfast.functions.sql import literal
from holdfast.schema import CATEGORY_INPUTS, NOT_PROVIDED

# Model feature -> (display label, unit suffix).
FEATURE_PHRASES = {
    "jour_souscription": ("jour de souscription", ""),
    "secteur": ("secteur", ""),
    "taille_entreprise": ("taille de l'entreprise", ""),
    "plan": ("formule", ""),
    "anciennete_mois": ("ancienneté", " mois"),
    "sieges_souscrits": ("sièges souscrits", ""),
    "utilisateurs_actifs": ("utilisateurs actifs", ""),
    "taux_adoption_pct": ("taux d'adoption", " %"),
    "connexions_30j": ("connexions du mois", ""),
    "heures_usage_30j": ("usage du mois", " h"),
    "fonctionnalites_utilisees": ("fonctionnalités utilisées", ""),
    "nb_integrations": ("intégrations actives", ""),
    "derniere_connexion_jours": ("jours depuis la dernière connexion", ""),
    "tickets_support_90j": ("tickets de support du trimestre", ""),
    "delai_reponse_support_h": ("délai de réponse du support", " h"),
    "csat": ("satisfaction", " sur 5"),
    "retards_paiement_12m": ("retards de paiement de l'année", ""),
    "revenu_mensuel_recurrent_eur": ("revenu mensuel", " €"),
}
INCREASES_RISK_LABEL = "(augmente le risque)"
DECREASES_RISK_LABEL = "(réduit le risque)"


def describe_feature(feature: str) -> str:
    """Format a feature's label and the row's value for it, such as ``satisfaction 2 sur 5``."""
    label, unit = FEATURE_PHRASES[feature]
    rounded = f"rint({feature})"
    rounded_text = f"nvl(string(try_cast({rounded} AS bigint)), string({rounded}))"
    display_value = feature if feature in CATEGORY_INPUTS else rounded_text
    return f"concat({literal(label + ' ')}, nvl(concat({display_value}, {literal(unit)}), {literal(NOT_PROVIDED)}))"


def reason(feature_name_expr: str, increases_risk: str) -> str:
    """Describe the feature named by ``feature_name_expr``, followed by the direction of its effect on the risk."""
    branches = " ".join(
        f"WHEN '{name}' THEN {describe_feature(name)}" for name in FEATURE_PHRASES
    )
    return f"concat(CASE {feature_name_expr} {branches} END, ' ', IF({increases_risk}, {literal(INCREASES_RISK_LABEL)}, {literal(DECREASES_RISK_LABEL)}))"
