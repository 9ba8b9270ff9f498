"""Column definitions for account deliveries: types, roles, valid ranges and sensitivity."""

ID = "client_id"
LABEL = "churn"
MONTH = "mois_lot"
SOURCE = "source"
SUBSCRIPTION_DATE = "date_souscription"
COMMENT = "commentaire_csm"
HEALTH = "sante_compte_fin_periode"
REVENUE = "revenu_mensuel_recurrent_eur"
ADOPTION = "taux_adoption_pct"
VALUE = "valeur_vie_client_eur"
PRICE = "prix_mensuel_par_siege_eur"

# Every column of the CRM export, in source order, mapped to (type to parse it as, role).
_COLUMN_SPECS = {
    "client_id": ("text", "identifier"),
    "date_souscription": ("date", "contract"),
    "jour_souscription": ("category", "contract"),
    "secteur": ("category", "firmographic"),
    "pays": ("category", "firmographic"),
    "taille_entreprise": ("category", "firmographic"),
    "plan": ("category", "contract"),
    "anciennete_mois": ("integer", "contract"),
    "sieges_souscrits": ("integer", "contract"),
    "utilisateurs_actifs": ("integer", "usage"),
    "taux_adoption_pct": ("decimal", "usage"),
    "connexions_30j": ("integer", "usage"),
    "heures_usage_30j": ("decimal", "usage"),
    "fonctionnalites_total": ("integer", "contract"),
    "fonctionnalites_utilisees": ("integer", "usage"),
    "nb_integrations": ("integer", "usage"),
    "derniere_connexion_jours": ("integer", "usage"),
    "tickets_support_90j": ("integer", "support"),
    "delai_reponse_support_h": ("decimal", "support"),
    "csat": ("integer", "support"),
    "retards_paiement_12m": ("integer", "billing"),
    "revenu_mensuel_recurrent_eur": ("decimal", "billing"),
    "couleur_theme_interface": ("category", "decoy"),
    "code_datacenter": ("category", "decoy"),
    "groupe_experimentation": ("text", "process artefact"),
    "commentaire_csm": ("text", "free text"),
    "sante_compte_fin_periode": ("integer", "known after the outcome"),
    "valeur_vie_client_eur": ("decimal", "decision weight"),
    "churn": ("integer", "target"),
}
COLUMN_KINDS = {name: kind for name, (kind, _) in _COLUMN_SPECS.items()}
COLUMN_ROLES = {name: role for name, (_, role) in _COLUMN_SPECS.items()}

EXPORT_COLUMNS = tuple(_COLUMN_SPECS)
OUTCOME_COLUMNS = (HEALTH, LABEL)
BATCH_COLUMNS = tuple(name for name in EXPORT_COLUMNS if name not in OUTCOME_COLUMNS)
CATEGORY_COLUMNS = tuple(
    name for name, kind in COLUMN_KINDS.items() if kind == "category"
)
NUMERIC_COLUMNS = tuple(
    name for name, kind in COLUMN_KINDS.items() if kind in ("integer", "decimal")
)
CONVERTED_COLUMNS = (SUBSCRIPTION_DATE, *NUMERIC_COLUMNS)
DECOY_COLUMNS = tuple(name for name, role in COLUMN_ROLES.items() if role == "decoy")

CATEGORY_INPUTS = ("jour_souscription", "secteur", "taille_entreprise", "plan")
NUMERIC_INPUTS = tuple(
    name
    for name in NUMERIC_COLUMNS
    if name not in ("fonctionnalites_total", VALUE, *OUTCOME_COLUMNS)
)
INPUTS = CATEGORY_INPUTS + NUMERIC_INPUTS
SEGMENT_COLUMNS = ("secteur", "pays", "taille_entreprise")

CATALOGUE_KINDS = {
    "prix_mensuel_par_siege_eur": "decimal",
    "fonctionnalites_incluses": "integer",
    "sla_reponse_h": "integer",
    "quota_stockage_go": "integer",
    "support_dedie": "text",
}

# Placeholders for nulls in model and drift categories, and in user-facing output.
NULL_CATEGORY = "<manquant>"
RARE_CATEGORY = "<rare>"
NOT_PROVIDED = "non renseigné"

EXPECTED_FORMATS = {
    "text": "text",
    "category": "category, in any case and padding",
    "integer": "whole number written as text",
    "decimal": "decimal written as text, with a point or a comma and an optional unit",
    "date": "date written 2024-02-06, 06/02/2024 or 06 Feb 2024",
}

# (min, max) bounds that hold by definition. Large but possible values belong to real customers.
VALID_RANGES = {
    name: (0, None) for name in NUMERIC_COLUMNS if name not in OUTCOME_COLUMNS
} | {
    ADOPTION: (0, 100),
    "csat": (1, 5),
}

SENSITIVITY = dict.fromkeys(EXPORT_COLUMNS, "none") | {
    ID: "pseudonym",
    COMMENT: "possible personal data",
    **dict.fromkeys(SEGMENT_COLUMNS, "company data, watched for fairness"),
    **dict.fromkeys((REVENUE, VALUE), "confidential commercial data"),
    "groupe_experimentation": "process data",
}
