"""Champion/challenger jobs: the promotion gate, promotion, rollback, and a dry run of the switch."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from holdfast import policy
from holdfast.functions import economics
from holdfast.functions.sql import literal, to_utc_date
from holdfast.learning.calibrated import fit_calibrated_models, score_calibrated
from holdfast.learning.linear import Logistic
from holdfast.learning.saved import save_served_model
from holdfast.learning.study import (
    SHARED_FOLDS,
    FULL_DATA_FOLD,
    Results,
    Study,
    to_metric_columns,
    with_folds,
)
from holdfast.operators import contacts, drift, metrics, requests
from holdfast.operators.enrichment import INPUTS_AND_RECEIVED
from holdfast.operators.frames import (
    aggregate,
    collect_small,
    materialize_df,
    with_sql_columns,
    create_local_df,
    union_all,
)
from holdfast.operators.scoring import RiskModel
from holdfast.plans.explanations import pairwise_agreement
from holdfast.plans.portfolio import Portfolio
from holdfast.plans.release import (
    SERVED_MODEL,
    publish_served_model,
    build_retraining_set,
)
from holdfast.schema import ID, INPUTS, LABEL, MONTH, VALUE
from holdfast.session import map_concurrently, materialise, run_concurrently
from holdfast.sources import tables
from holdfast.sources.folders import Folder, resolve_output_folder
from holdfast.sources.registry import CHALLENGER, CHAMPION, PREVIOUS

MIN_STRATUM_ACCOUNTS = 10
_ALIASES_SCHEMA = "alias string, version_modele string, family string, sha256 string"
_PROMOTION_GATE_SCHEMA = (
    "repetition int, fold int, learning_rows bigint, held_out bigint, leavers bigint, champion_ap double, "
    "candidate_ap double, paired_gain double, threshold double, folds_won int, promote boolean"
)


class _RegistrySnapshot(NamedTuple):
    """The registry's state at one stage of a dry run."""

    name: str
    versions: dict[str, str]
    champion: RiskModel
    profile: drift.ReferenceProfile


def model_aliases(spark: SparkSession, data_dir: str, *, registry: str) -> DataFrame:
    """Return the model for each registry alias. An empty registry is first initialised from ``served_models``."""
    model_registry = _build_portfolio_with_registry(spark, data_dir, registry).registry
    return create_local_df(
        spark,
        [
            model_registry.entry(alias) | {"alias": alias}
            for alias in sorted(model_registry.aliases())
        ],
        _ALIASES_SCHEMA,
    )


def promote_model(
    spark: SparkSession,
    data_dir: str,
    *,
    registry: str,
    model: str = CHALLENGER,
    declared_change: bool = False,
) -> DataFrame:
    """Promote a registered model to champion with its own reference profile, and return the aliases.

    A model with a different family or feature set is rejected unless ``declared_change`` is set.
    """
    portfolio = _build_portfolio_with_registry(spark, data_dir, registry)
    portfolio.ensure_profile(model)
    portfolio.registry.promote(model, declared_change=declared_change)
    return model_aliases(spark, data_dir, registry=registry)


def roll_back_model(spark: SparkSession, data_dir: str, *, registry: str) -> DataFrame:
    """Restore the previous champion with its own reference profile, and return the aliases."""
    portfolio = _build_portfolio_with_registry(spark, data_dir, registry)
    portfolio.ensure_profile(PREVIOUS)
    portfolio.registry.roll_back()
    return model_aliases(spark, data_dir, registry=registry)


def champion_switch_run(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Dry-run the challenger's promotion and rollback in an isolated registry.

    Returns one row per stage and batch, showing that risk scores, drift, the contact list and on-demand responses
    all use the current champion. ``entered`` counts the accounts that the switch added to the contact list.
    """
    registry = (
        resolve_output_folder(spark, output, "champion_switch_run")
        .next_numbered("registry")
        .path
    )
    portfolio = _build_portfolio_with_registry(spark, data_dir, registry)
    requests_df = tables.repartition_small_scan(
        portfolio.table("score_requests")
    ).dropDuplicates(["request_id"])
    monthly_requests_df = requests_df.selectExpr(
        f"trunc({to_utc_date('emis_le')}, 'month') AS {MONTH}", "corps"
    )
    accounts_df, request_inputs_df, _ = run_concurrently(
        lambda: materialise(
            portfolio.batch_inputs().select(MONTH, ID, VALUE, *INPUTS_AND_RECEIVED)
        ),
        lambda: requests.get_accepted_inputs(
            monthly_requests_df, portfolio.prices, [MONTH]
        ),
        lambda: portfolio.ensure_profile(CHAMPION),
    )
    stages = []
    for name, job in (
        ("initial", model_aliases),
        ("promoted", promote_model),
        ("rolled_back", roll_back_model),
    ):
        versions = dict(
            job(spark, data_dir, registry=registry)
            .select("alias", "version_modele")
            .collect()
        )
        stages.append(
            _RegistrySnapshot(
                name, versions, portfolio.risk_model(), portfolio.profile()
            )
        )

    def build_contact_list(stage: _RegistrySnapshot) -> DataFrame:
        scored_df = stage.champion.with_risk(accounts_df, "proba_churn").select(
            MONTH, ID, VALUE, "proba_churn"
        )
        gains_df = with_sql_columns(
            scored_df, gain_eur=economics.gain("proba_churn", VALUE)
        )
        cooldown_df = contacts.with_cooldown(
            gains_df, portfolio.table("contact_history")
        )
        return contacts.with_contact_selection(
            materialise(cooldown_df.select(*gains_df.columns, "held_back"))
        )

    def summarize_stage(
        stage: _RegistrySnapshot, current_df: DataFrame, previous_df: DataFrame | None
    ) -> DataFrame:
        bin_counts_df = materialise(
            drift.bin_counts(
                stage.champion.with_risk(accounts_df, drift.SCORE), stage.profile.edges
            )
        )
        score_drift_df = (
            drift.evidence(bin_counts_df, stage.profile)
            .filter(f"variable = '{drift.SCORE}'")
            .select(MONTH, "psi")
        )
        request_risk_df = aggregate(
            stage.champion.with_risk(request_inputs_df, "risk"),
            [MONTH],
            request_risk="avg(risk)",
        )
        summary_df = (
            _summarize_contact_lists(current_df, previous_df)
            .join(score_drift_df, MONTH, "left")
            .join(request_risk_df, MONTH, "left")
        )
        alias_exprs = (
            f"{literal(stage.versions[alias])} AS {alias}"
            for alias in (CHAMPION, PREVIOUS)
        )
        metric_exprs = (
            "accounts",
            "mean_risk",
            "psi AS score_psi",
            "held_back",
            "selected",
            "entered",
            "request_risk",
        )
        return materialize_df(
            summary_df.selectExpr(
                f"'{stage.name}' AS stage", MONTH, *alias_exprs, *metric_exprs
            )
        )

    contact_lists = map_concurrently(build_contact_list, stages)
    return union_all(
        map_concurrently(
            summarize_stage, stages, contact_lists, [None, *contact_lists[:-1]]
        )
    )


def retrain_promotion_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    registry: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Evaluate a model retrained on observed outcomes against the champion on 25 shared folds.

    Folds are grouped by account, and the champion is never refitted. The candidate is registered as the challenger,
    in a copy of ``served_models`` if no ``registry`` is given; the champion stays in production. Writes per-fold
    metrics with a promotion recommendation, and a model agreement report. Returns an empty DataFrame if either
    class has fewer than ten accounts.
    """
    folder = resolve_output_folder(spark, output, "retrain_promotion_gate")
    portfolio = _build_portfolio_with_registry(
        spark, data_dir, registry or folder.locate("registry")
    )
    champion = portfolio.risk_model()
    training_df = build_retraining_set(portfolio)
    strata_df = materialise(
        aggregate(
            training_df, ["account"], **{LABEL: f"max_by({LABEL}, {MONTH})"}
        ).toDF(ID, LABEL)
    )
    if (
        min(
            strata_df.selectExpr(
                f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)"
            ).first()
        )
        < MIN_STRATUM_ACCOUNTS
    ):
        return create_local_df(spark, [], _PROMOTION_GATE_SCHEMA)

    fold_positions_df = with_folds(strata_df).selectExpr(f"{ID} AS account", "places")
    study = Study(
        training_df.join(fold_positions_df, "account").select(
            ID, LABEL, *INPUTS, "places"
        )
    )
    *fold_models, final_model = fit_calibrated_models(
        study, Logistic(), [*SHARED_FOLDS, FULL_DATA_FOLD], ["served"]
    )["served"]
    holdout_pairs = [
        (model, fold.held_out)
        for model, fold in zip(fold_models, SHARED_FOLDS, strict=True)
    ]
    champion_scores_df = champion.with_risk(study.table, "proba").selectExpr(
        LABEL, "proba", "posexplode(places) AS (turn, place)"
    )
    candidate_results, champion_results, challenger = run_concurrently(
        lambda: _compute_fold_results(
            to_metric_columns(score_calibrated(study.table, holdout_pairs, [ID]))
        ),
        lambda: _compute_fold_results(
            with_sql_columns(
                champion_scores_df,
                request=f"turn * {policy.FOLDS} + place % {policy.FOLDS}",
            )
        ),
        lambda: publish_served_model(
            portfolio.registry, study, final_model, {}, training_df, CHALLENGER
        ),
    )
    recommendation = {
        "learning_rows": sum(champion_results.values("accounts")[: policy.FOLDS]),
        "paired_gain": candidate_results.minus(champion_results).mean(),
        "threshold": champion_results.deviation(),
        "folds_won": sum(
            gain > 0 for gain in candidate_results.minus(champion_results).values()
        ),
        "promote": candidate_results.beats(champion_results),
    }
    fold_records = [
        dict(zip(("repetition", "fold"), divmod(index, policy.FOLDS), strict=True))
        | {
            "held_out": champion_fold["accounts"],
            "leavers": champion_fold["churners"],
            **recommendation,
        }
        | {
            "champion_ap": champion_fold["average_precision"],
            "candidate_ap": candidate_fold["average_precision"],
        }
        for index, (champion_fold, candidate_fold) in enumerate(
            zip(champion_results.folds, candidate_results.folds, strict=True)
        )
    ]
    folder.write_report(
        "agreement",
        pairwise_agreement(portfolio, {CHALLENGER: challenger, CHAMPION: champion}),
    )
    return folder.write_report(
        "gate",
        create_local_df(spark, fold_records, _PROMOTION_GATE_SCHEMA),
        advice=recommendation,
    )


def _build_portfolio_with_registry(
    spark: SparkSession, data_dir: str, registry: str
) -> Portfolio:
    """Build a portfolio, initialising its registry with the ``served_models`` and their aliases if it is empty."""
    portfolio = Portfolio(spark, data_dir, registry)
    if not portfolio.registry.entries():
        for alias, model in Portfolio(spark, data_dir).models().items():
            save_served_model(
                Folder(spark, str(registry)), SERVED_MODEL, model, {}, alias
            )
    return portfolio


def _summarize_contact_lists(
    current_df: DataFrame, previous_df: DataFrame | None
) -> DataFrame:
    previously_selected_df = (
        current_df if previous_df is None else previous_df
    ).filter("statut = 'selected'")
    previous_keys_df = previously_selected_df.selectExpr(MONTH, ID, "true AS known")
    return aggregate(
        current_df.join(previous_keys_df, [MONTH, ID], "left"),
        [MONTH],
        accounts="count(*)",
        mean_risk="avg(proba_churn)",
        held_back="count_if(held_back)",
        selected="count_if(statut = 'selected')",
        entered=(
            "bigint(NULL)"
            if previous_df is None
            else "count_if(statut = 'selected' AND known IS NULL)"
        ),
    )


def _compute_fold_results(scores_df: DataFrame) -> Results:
    fold_metrics = collect_small(
        metrics.compute_ranking_metrics(scores_df, ["request"])
    )
    return Results(sorted(fold_metrics, key=lambda fold: fold["request"]))
