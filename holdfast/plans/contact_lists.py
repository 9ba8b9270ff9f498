"""The account managers' monthly contact list."""

from pyspark.sql import DataFrame, SparkSession

from holdfast import policy
from holdfast.functions import economics
from holdfast.functions.sql import literal, quote_identifier
from holdfast.operators import contacts
from holdfast.operators.frames import aggregate, with_sql_columns
from holdfast.plans.explanations import explained_accounts
from holdfast.plans.portfolio import Portfolio
from holdfast.schema import ID, MONTH, REVENUE, VALUE
from holdfast.session import materialise
from holdfast.sources.csv_files import write_csv
from holdfast.sources.folders import Folder, resolve_output_folder
from holdfast.sources.registry import CHAMPION

# Recommended action for each status, and for selected accounts assigned to the control group.
ACTIONS = {
    "selected": "À contacter ce mois",
    "reserve": "En réserve (rentable, hors capacité)",
    "cooldown": "En carence (contacté récemment)",
    "none": "Pas d'action",
}
CONTROL_ACTION = "Groupe témoin (pas de contact)"

_ACTION_WHEN_CLAUSES = " ".join(
    f"WHEN statut = '{status}' THEN {literal(action)}"
    for status, action in ACTIONS.items()
)

# Maps each CSV header expected by the CRM import to its SQL expression.
CSV_EXPORT_COLUMNS = {
    "Priorité": "rang",
    "Compte": ID,
    "Action recommandée": f"CASE WHEN temoin THEN {literal(CONTROL_ACTION)} {_ACTION_WHEN_CLAUSES} END",
    "Risque de départ": "tranche_risque",
    "Risque (%)": "proba_pct",
    "Valeur client estimée (k€)": f"try_cast(bround({VALUE} / 1000, 1) AS decimal(38, 1))",
    "Revenu mensuel (€)": f"try_cast(rint({REVENUE}) AS bigint)",
    "Gain attendu d'un contact (€)": "try_cast(rint(gain_eur) AS bigint)",
    "Pourquoi ce compte ?": "motif",
    "Déjà contacté": "nvl(concat('Contacté le ', dernier_contact), 'Nouveau')",
    "Généré le": MONTH,
    "Modèle": "modele",
}
_LIST_COLUMNS = (
    MONTH,
    ID,
    "rang",
    "statut",
    "temoin",
    "tranche_risque",
    "proba_pct",
    "gain_eur",
    "motif",
    "dernier_contact",
    "modele",
)


def contact_cooldown(
    spark: SparkSession,
    data_dir: str,
    *,
    registry: str | None = None,
    alias: str = CHAMPION,
) -> DataFrame:
    """Return the latest prior contact and cooldown status of each previously contacted batch account.

    A recently contacted account is suppressed unless its case has become more urgent.
    """
    portfolio = Portfolio(spark, data_dir, registry)
    scored_df = portfolio.risk_model(alias).with_risk(portfolio.batch_inputs(), "risk")
    gains_df = scored_df.selectExpr(
        MONTH, ID, f"{economics.gain('risk', VALUE)} AS gain_eur"
    )
    contacted_df = contacts.with_cooldown(
        gains_df, portfolio.table("contact_history")
    ).filter("dernier_contact IS NOT NULL")
    return contacted_df.select(
        MONTH,
        ID,
        "dernier_contact",
        "gain_au_contact_eur",
        "evenement_critique",
        "gain_eur",
        "recent",
        "gain_rose",
        "held_back",
    )


def crm_contact_list(
    spark: SparkSession,
    data_dir: str,
    *,
    batch: str | None = None,
    month: str | None = None,
    history: str | None = None,
    registry: str | None = None,
    alias: str = CHAMPION,
    capacity: int = policy.CAPACITY,
    output: str | None = None,
) -> DataFrame:
    """Build each month's contact list with reasons, applying a cooldown, a capacity limit and a random control group.

    ``batch`` and ``history`` override the input tables with other tables or CSV files; ``month`` sets the date
    of a batch that has no ``mois_lot``. Each list is exported to a folder named after its date, as CSV files whose
    names sort in priority order. The control group seeds are recorded. The comment column is never exported.
    """
    portfolio = Portfolio(
        spark, data_dir, registry, month, monthly_batches=batch, contact_history=history
    )
    model = portfolio.model(alias)
    accounts_df = explained_accounts(portfolio, model).selectExpr(
        MONTH,
        ID,
        VALUE,
        REVENUE,
        "proba_churn",
        "motif",
        f"{economics.gain('proba_churn', VALUE)} AS gain_eur",
    )
    cooldown_df = contacts.with_cooldown(
        accounts_df, portfolio.table("contact_history")
    )
    candidates_df = materialise(
        cooldown_df.select(*accounts_df.columns, "dernier_contact", "held_back")
    )
    contact_list_df = with_sql_columns(
        contacts.with_contact_selection(candidates_df, capacity),
        tranche_risque=economics.risk_band("proba_churn"),
        proba_pct="int(rint(100 * proba_churn))",
        modele=literal(model.version_modele),
    )
    _export_contact_lists(
        contact_list_df,
        resolve_output_folder(spark, output, "crm_contact_list").next_numbered("lists"),
    )
    return contact_list_df.select(*_LIST_COLUMNS)


def _export_contact_lists(contact_list_df: DataFrame, folder: Folder) -> None:
    """Write each month's CSV files, and a report of its control group's seed and size."""
    export_df = contact_list_df.orderBy(MONTH, "rang").selectExpr(
        MONTH,
        *(
            f"{sql} AS {quote_identifier(header)}"
            for header, sql in CSV_EXPORT_COLUMNS.items()
        ),
    )
    control_summary_df = aggregate(
        contact_list_df,
        [MONTH],
        seed=contacts.CONTROL_SEED,
        selected="count_if(statut = 'selected')",
        controls="count_if(temoin)",
    )
    # Write the report last, because Spark's CSV write fails if the output folder already exists.
    write_csv(export_df, folder.path, separator=";", folders_by=[MONTH])
    folder.write_report("control_draws", control_summary_df)
