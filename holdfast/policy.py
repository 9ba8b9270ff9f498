"""Central configuration for retention business rules, model evaluation and monitoring."""

SEED = 42

# Economics of a retention contact.
EFFICACY = 0.25
CONTACT_COST = 135.0
CAPACITY = 140
FULL_CAPACITY_ACCOUNTS = 5000

# Contact list rules.
CONTROL_SHARE = 0.10
COOLDOWN_MONTHS = 2
REENTRY_GAIN_FACTOR = 1.5
RISK_BANDS = ((0.6, "Très élevé"), (0.4, "Élevé"), (0.2, "Modéré"), (0.0, "Faible"))

# Evaluation protocol.
TEST_SHARE = 0.20
FOLDS = 5
REPETITIONS = 5
BOOTSTRAP_RESAMPLES = 1000
MAX_CALIBRATION_ERROR = 0.05
MAX_OVERFIT_GAP = 0.05

# Fairness across segments.
MIN_SEGMENT_ACCOUNTS = 50
MIN_SEGMENT_CHURNERS = 10
FAIR_RECALL_RATIO = 0.8
MONITORED_COUNTRY = "Suisse"

# Monitoring and retraining.
KEY_VARIABLES = (
    "derniere_connexion_jours",
    "anciennete_mois",
    "nb_integrations",
    "tickets_support_90j",
)
PSI_ALERT = 0.25
PSI_MODERATE = 0.10
MODERATE_DRIFTS_TO_ALERT = 3
MISSING_ALERT_FACTOR = 2.0
MAX_VOLUME_GAP = 0.30
MAX_PRECISION_DROP = 0.15
MIN_REVENUE_COVERAGE = 0.5
RETRAIN_EVERY_MONTHS = 3
RETRAIN_WINDOW_MONTHS = 12
OUTCOME_DELAY_MONTHS = 3
