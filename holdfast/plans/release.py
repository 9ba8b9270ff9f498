"""Model release jobs: one-time test set evaluation, calibration, publishing and retraining."""

from collections.abc import Mapping
from dataclasses import asdict
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.errors import IntegrityError, ProtocolError
from holdfast.learning.blocks import Sample, join_lookups
from holdfast.learning.calibrated import (
    CalibratedModel,
    fit_calibrated_models,
    score_calibrated,
)
from holdfast.learning.calibration import (
    Isotonic,
    Sigmoid,
    fit_isotonics,
    fit_sigmoids,
    apply_calibration,
)
from holdfast.learning.importance import precision_drops, with_donors
from holdfast.learning.linear import Logistic
from holdfast.learning.saved import load_model, save_model, save_served_model
from holdfast.learning.study import (
    SHARED_FOLDS,
    FULL_DATA_FOLD,
    Study,
    evaluate,
    exceeds,
    split_train_test,
    with_folds,
)
from holdfast.operators import bootstrap, contacts, metrics
from holdfast.operators.cleaning import with_category_labels
from holdfast.operators.correlation import agreement
from holdfast.operators.drift import ReferenceProfile
from holdfast.operators.enrichment import INPUTS_AND_RECEIVED, get_received_column
from holdfast.operators.fingerprints import content_fingerprint, get_training_metadata
from holdfast.operators.frames import (
    aggregate,
    collect_small,
    with_sql_columns,
    distinct_values,
    create_local_df,
    get_num_partitions,
)
from holdfast.operators.outcomes import LIST_MONTH
from holdfast.operators.scoring import ServedModel, top_contributions_expr
from holdfast.plans.evaluation import compute_calibration_bins
from holdfast.plans.outcomes import judged_for_retraining
from holdfast.plans.portfolio import Portfolio
from holdfast.plans.selection import well_calibrated
from holdfast.schema import ID, INPUTS, LABEL, MONTH, REVENUE, SEGMENT_COLUMNS, VALUE
from holdfast.session import materialise, run_concurrently
from holdfast.sources.folders import Folder, resolve_output_folder, read_json_document
from holdfast.sources.registry import CHALLENGER, CHAMPION, ModelRegistry
from holdfast.sources.stored_tables import write_table

EVALUATED_MODEL = "churn_evaluated"
SERVED_MODEL = "churn_served"
IMPORTANCE_PERMUTATIONS = 30
NUM_EXPLAINED_FACTORS = 6


class FinalModel:
    """A sigmoid-calibrated logistic model fitted on the training set, together with its held-out test set."""

    def __init__(self, portfolio: Portfolio, extra_columns: tuple[str, ...] = ()):
        train_df, self.test = split_train_test(
            portfolio.labelled_inputs(), (*INPUTS, *extra_columns)
        )
        self.study = Study(with_folds(train_df.select(ID, LABEL, *INPUTS), 1))
        (self.model,) = fit_calibrated_models(
            self.study, Logistic(), [FULL_DATA_FOLD], ["sigmoid"]
        )["sigmoid"]

    @cached_property
    def test_scores(self) -> DataFrame:
        """The test set with predicted probabilities in ``proba``, computed once and cached."""
        return materialise(
            score_calibrated(
                self.test, [(self.model, Sample())], self.test.columns
            ).drop("request", "target")
        )


class HoldoutEvaluationRecord:
    """An audit record that limits a job to one test set evaluation, unless a reason is given in ``motive``."""

    def __init__(self, folder: Folder, name: str, motive: str | None):
        self._folder = folder
        self._name = name
        self._motive = motive
        self._earlier = folder.read_json(name)
        if self._earlier and not motive:
            raise ProtocolError(
                f"the test part was already read on {self._earlier['date']}: give a motive to read it again"
            )

    def write(self, **content) -> None:
        """Record this evaluation, keeping previous ones in the history."""
        history = (
            [*self._earlier.pop("history"), self._earlier] if self._earlier else []
        )
        self._folder.write_json(
            self._name,
            {
                "date": date.today(),
                "motive": self._motive,
                **content,
                "history": history,
            },
        )


def final_test_evaluation(
    spark: SparkSession,
    data_dir: str,
    *,
    motive: str | None = None,
    publish_only: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Train the calibrated model, evaluate it once on the test set, and publish it with its model card.

    Returns the metrics with bootstrap confidence intervals. A second evaluation into the same ``output``
    requires a ``motive``. ``publish_only`` refits and saves without reading the test set, and returns the
    previously recorded metrics, if any.
    """
    folder = resolve_output_folder(spark, output, "final_test_evaluation")
    audit_record = (
        None
        if publish_only
        else HoldoutEvaluationRecord(folder, "evaluation.json", motive)
    )
    final_model = FinalModel(Portfolio(spark, data_dir))
    if audit_record:
        scores_df = final_model.test_scores
        (observed,), intervals = run_concurrently(
            lambda: collect_small(metrics.compute_protocol_metrics(scores_df)),
            lambda: {
                row.pop("variable"): row
                for row in collect_small(
                    bootstrap.compute_confidence_intervals(
                        bootstrap.bootstrap_metrics(scores_df)
                    )
                )
            },
        )
        test_counts = {
            "test_accounts": observed["accounts"],
            "test_churners": observed["churners"],
        }
        audit_record.write(
            metrics=[
                {
                    "metric": name,
                    "observed": observed[name],
                    **intervals.get(name, {}),
                    **test_counts,
                }
                for name in metrics.METRICS
            ]
        )
    test_metrics = folder.read_json("evaluation.json", {}).get("metrics", [])
    save_model(
        folder / "registry",
        EVALUATED_MODEL,
        final_model.model,
        _build_model_card(final_model.study, "five sigmoid copies", test_metrics),
    )
    _verify_reloaded_scores(
        final_model.study,
        final_model.model,
        load_model(folder / "registry", EVALUATED_MODEL),
    )
    return create_local_df(
        spark,
        test_metrics,
        "metric string, observed double, low double, high double, test_accounts bigint, test_churners bigint",
    )


def sealed_scores_readout(
    spark: SparkSession,
    data_dir: str,
    *,
    motive: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score the test set once and save each account's decisions at both operating points for downstream analysis.

    Writes ``scores``, which ``validation_report`` can read, and an audit record with the fingerprint of the
    IDs, a calibration curve and explanations for three example accounts. A rerun requires a ``motive``.
    """
    portfolio = Portfolio(spark, data_dir)
    folder = resolve_output_folder(spark, output, "sealed_scores_readout")
    audit_record = HoldoutEvaluationRecord(folder, "readout.json", motive)
    final_model = FinalModel(
        portfolio, (VALUE, get_received_column(REVENUE), *SEGMENT_COLUMNS)
    )
    scores_df = final_model.test_scores
    test_count = final_model.test_scores.count()
    capacity = round(
        policy.CAPACITY
        * test_count
        / max(test_count + final_model.study.table.count(), 1)
    )
    decisions_df = contacts.with_contact_rule(
        contacts.with_protocol_flag(scores_df), capacity
    )

    readout_df = decisions_df.selectExpr(
        *(
            ID,
            LABEL,
            VALUE,
            f"{get_received_column(REVENUE)} AS mrr_eur",
            "proba",
            "net_value AS valeur_nette_eur",
            "rang",
        ),
        *(
            "treated AS traite_metier",
            "protocol AS signale_protocole",
            *SEGMENT_COLUMNS,
        ),
    )
    contributions = {name: final_model.model.contribution(name) for name in INPUTS}
    saved_df, id_fingerprint, calibration_curve, explanations = run_concurrently(
        lambda: write_table(
            folder / "scores", with_category_labels(readout_df, portfolio.export)
        ),
        lambda: content_fingerprint(scores_df.select(ID)),
        lambda: collect_small(
            compute_calibration_bins(scores_df)
            .filter("strategy = 'quantile'")
            .orderBy("bin")
        ),
        lambda: illustrative_accounts(
            join_lookups(decisions_df, final_model.model.lookups()),
            capacity,
            contributions,
        ),
    )
    audit_record.write(
        test_ids=id_fingerprint,
        capacity=capacity,
        calibration_curve=calibration_curve,
        explained=explanations,
    )
    return saved_df.drop(*SEGMENT_COLUMNS)


def illustrative_accounts(
    decisions_df: DataFrame, capacity: int, contributions: Mapping[str, str]
) -> dict[str, dict | None]:
    """Return three example accounts with their top feature contributions.

    The examples are the top-ranked account, the last within capacity and the first treated non-churner.
    """
    factors_expr = top_contributions_expr(contributions, NUM_EXPLAINED_FACTORS)
    top_ranked_df = with_sql_columns(
        decisions_df.filter(f"rang <= {max(capacity, 1)}"), factors=factors_expr
    ).select(
        ID,
        "rang",
        "proba",
        "treated",
        LABEL,
        "factors.variable",
        "factors.contribution",
    )
    ranked_accounts = sorted(
        collect_small(top_ranked_df), key=lambda account: account["rang"]
    )
    return {
        "first": next(iter(ranked_accounts), None),
        "last_within_capacity": next(reversed(ranked_accounts[:capacity]), None),
        "first_treated_stayer": next(
            (
                account
                for account in ranked_accounts
                if account["treated"] and not account[LABEL]
            ),
            None,
        ),
    }


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the final model's average precision on the test set when each feature is permuted."""
    final_model = FinalModel(Portfolio(spark, data_dir))
    paired_df = with_donors(final_model.test, INPUTS, IMPORTANCE_PERMUTATIONS)
    drops_df = precision_drops(final_model.model.score_swapped(paired_df, ["shuffle"]))
    lower_quantile, upper_quantile = bootstrap.CI_QUANTILES
    summary_df = aggregate(
        drops_df,
        ["variable"],
        base_ap="max(base_ap)",
        mean_drop="avg(drop)",
        low=f"percentile(drop, {lower_quantile})",
        high=f"percentile(drop, {upper_quantile})",
    )
    return with_sql_columns(summary_df, demonstrated="nvl(low > 0, false)")


def served_model_build(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the single serving model and report whether it is equivalent to the evaluated five-model ensemble.

    The model is registered as champion in the output folder's ``registry``, from which other jobs load it
    and its reference profile.
    """
    labelled_df = materialise(
        Portfolio(spark, data_dir)
        .labelled_inputs()
        .select(ID, LABEL, *INPUTS_AND_RECEIVED)
    )
    study = Study(with_folds(split_train_test(labelled_df)[0]))
    models = fit_calibrated_models(
        study, Logistic(), [*SHARED_FOLDS, FULL_DATA_FOLD], ["served", "sigmoid"]
    )
    scores_df = score_calibrated(
        study.table,
        [(fold_models[-1], Sample()) for fold_models in models.values()],
        [ID],
    )
    pivoted_df = aggregate(
        scores_df,
        [ID],
        **{
            method: f"max(IF(request = {index}, proba, NULL))"
            for index, method in enumerate(models)
        },
    )
    cv_results, (agreement_metrics,) = run_concurrently(
        lambda: evaluate(study.table, models, SHARED_FOLDS, score_calibrated),
        lambda: collect_small(agreement(pivoted_df, list(models))),
    )
    gain = cv_results["served"].minus(cv_results["sigmoid"]).mean()
    threshold = cv_results["sigmoid"].deviation()
    model_metrics = agreement_metrics | {
        "paired_gain": gain,
        "threshold": threshold,
        "equivalent": gain is not None and not exceeds(abs(gain), threshold),
        "calibration_error": cv_results["served"].mean("calibration_error"),
        "calibration_ok": well_calibrated(cv_results["served"]),
    }
    registry = ModelRegistry(
        resolve_output_folder(spark, output, "served_model_build") / "registry"
    )
    publish_served_model(
        registry, study, models["served"][-1], model_metrics, labelled_df, CHAMPION
    )
    schema = (
        "accounts bigint, paired_gain double, threshold double, equivalent boolean, calibration_error double, "
        "calibration_ok boolean, spearman double, mean_gap double, max_gap double"
    )
    return create_local_df(spark, [model_metrics], schema)


def quarterly_retrain(
    spark: SparkSession,
    data_dir: str,
    *,
    registry: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Retrain on recent outcomes unaffected by contacts, and score the latest batch with champion and challenger.

    The new model is saved as challenger with a new reference profile, in the champion's ``registry`` or else in
    the output folder; the champion stays in production. Returns an empty DataFrame if either class has fewer
    than five training rows.
    """
    portfolio = Portfolio(spark, data_dir, registry)
    folder = resolve_output_folder(spark, output, "quarterly_retrain")
    champion = portfolio.risk_model()
    train_df = build_retraining_set(portfolio)
    retained_count, churned_count = train_df.selectExpr(
        f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)"
    ).first()
    if min(retained_count, churned_count) < policy.FOLDS:
        return create_local_df(
            spark,
            [],
            f"{ID} string, learning_rows bigint, champion_proba double, new_proba double",
        )

    study = Study(with_folds(train_df.select(ID, LABEL, *INPUTS), 1))
    (model,) = fit_calibrated_models(study, Logistic(), [FULL_DATA_FOLD], ["served"])[
        "served"
    ]
    model_registry = portfolio.registry or ModelRegistry(folder / "registry")
    challenger = publish_served_model(
        model_registry, study, model, {}, train_df, CHALLENGER
    )
    scored_df = champion.with_risk(
        _load_repartitioned_inputs(portfolio, portfolio.latest_batch()),
        "champion_proba",
    )
    return challenger.prepared(scored_df).selectExpr(
        ID,
        f"{retained_count + churned_count}L AS learning_rows",
        "champion_proba",
        f"{challenger.risk()} AS new_proba",
    )


def build_retraining_set(portfolio: Portfolio) -> DataFrame:
    """Join the outcomes eligible for retraining to the features from their batch.

    An ``account`` can appear in several months, so each row gets a composite ID of month and account.
    """

    def filter_to_matching_months(df: DataFrame, other_df: DataFrame) -> DataFrame:
        return df.filter(
            F.col(MONTH).isin(
                distinct_values(other_df.filter(f"{MONTH} IS NOT NULL"), MONTH)
            )
        )

    eligible_df = judged_for_retraining(portfolio.table("list_outcomes")).filter(
        "excluded IS NULL"
    )
    labels_df = eligible_df.selectExpr(
        ID, f"{LIST_MONTH} AS {MONTH}", f"label AS {LABEL}"
    )
    # Outcome corrections and batch cleaning apply per month, so months missing from either side can be pruned.
    labels_df = materialise(filter_to_matching_months(labels_df, portfolio.batches))
    inputs_df = _load_repartitioned_inputs(
        portfolio, filter_to_matching_months(portfolio.batches, labels_df)
    )
    train_df = with_sql_columns(inputs_df.join(labels_df, [MONTH, ID]), account=ID)
    row_id_expr = f"concat_ws(' ', {MONTH}, account) AS {ID}"
    return materialise(
        train_df.selectExpr(row_id_expr, "account", MONTH, LABEL, *INPUTS_AND_RECEIVED)
    )


def publish_served_model(
    registry: ModelRegistry,
    study: Study,
    model: CalibratedModel,
    model_metrics: dict,
    reference_df: DataFrame,
    alias: str,
) -> ServedModel:
    """Register a single calibrated model under an alias and save its reference profile.

    The profile is computed from ``reference_df``, which should already be materialised.
    """
    model_card = _build_model_card(study, "one sigmoid", model_metrics)
    served_model = model.deployed(
        f"risque {model_card['training']['content'][:8]}", date.today()
    )
    profile = ReferenceProfile.learn(reference_df, served_model)
    profile.save(
        registry.folder,
        save_served_model(
            registry.folder, SERVED_MODEL, served_model, model_card, alias
        )["profile"],
    )
    return served_model


def score_recalibration(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit sigmoid and isotonic calibrators on the recorded test scores, then save and apply both."""
    scored_df = Portfolio(spark, data_dir).table("scored_accounts")
    calibration_df = scored_df.selectExpr(
        "0 AS request", "proba AS score", f"double({LABEL}) AS target"
    )
    (sigmoid,), (isotonic,) = run_concurrently(
        lambda: fit_sigmoids(calibration_df, 1),
        lambda: fit_isotonics(calibration_df, 1),
    )
    folder = resolve_output_folder(spark, output, "score_recalibration")
    folder.write_json(
        "calibration.json", {"sigmoid": asdict(sigmoid), "isotonic": asdict(isotonic)}
    )
    return with_calibrated_scores(
        scored_df.select(ID, "proba"), folder.locate("calibration.json")
    )


def with_calibrated_scores(scores_df: DataFrame, calibration_path: str) -> DataFrame:
    """Add ``sigmoid_proba`` and ``isotonic_proba`` by applying the saved calibrators to ``proba``."""
    params = read_json_document(scores_df.sparkSession, calibration_path)
    calibrators = {
        "sigmoid": Sigmoid(**params["sigmoid"]),
        "isotonic": Isotonic(**params["isotonic"]),
    }
    return scores_df.withColumns(
        {
            f"{method}_proba": apply_calibration([calibrator], "0", "proba")
            for method, calibrator in calibrators.items()
        }
    )


def _verify_reloaded_scores(
    study: Study, trained_model: CalibratedModel, reloaded_model: CalibratedModel
) -> None:
    """Raise ``IntegrityError`` if the trained and reloaded models score the training rows differently."""
    scores_df = score_calibrated(
        study.table, [(trained_model, Sample()), (reloaded_model, Sample())], [ID]
    )
    diffs_df = aggregate(scores_df, [ID], gap="max(proba) - min(proba)")
    if not diffs_df.filter("gap > 1e-12").isEmpty():
        raise IntegrityError(
            "the saved model does not give the scores of the one that was trained"
        )


def _load_repartitioned_inputs(
    portfolio: Portfolio, batches_df: DataFrame
) -> DataFrame:
    """Repartition the raw batches and build their model inputs.

    A few batches span only a few files, so cleaning would otherwise run on too few tasks.
    """
    return portfolio.batch_inputs(
        batches_df.repartition(get_num_partitions(portfolio.spark))
    )


def _build_model_card(
    study: Study, calibration: str, model_metrics: dict | list
) -> dict:
    return {
        "variables": INPUTS,
        "settings": asdict(Logistic())
        | {"calibration": calibration, "seed": policy.SEED},
        "metrics": model_metrics,
        "training": get_training_metadata(study.table.drop("places")),
    }
