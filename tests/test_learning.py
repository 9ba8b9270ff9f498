"""Test encodings, linear models, calibration and trees against brute-force references and on held-out data."""

import math
import shutil
from dataclasses import replace
from datetime import date
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from holdfast.errors import IntegrityError
from holdfast.learning import shapley
from holdfast.learning.blocks import Sample, sigmoid
from holdfast.learning.calibrated import fit_calibrated_models, score_calibrated
from holdfast.learning.calibration import fit_isotonics, fit_sigmoids
from holdfast.learning.encoding import RARE_CATEGORY, Encoding
from holdfast.learning.linear import MIN_WARM_START_FITS, Logistic, Ridge
from holdfast.learning.saved import load_model, load_risk_model, save_model
from holdfast.learning.study import FULL_DATA_FOLD, Fold, Study, with_folds
from holdfast.learning.tree_learners import Boosted, Forest
from holdfast.operators.frames import with_sql_columns
from holdfast.sources.folders import Folder
from tests.support import assert_same_rows, to_pandas, roc_auc

FEATURES = ("usage", "seats", "flat", "secteur")
LEARNING = Sample("serial % 4 > 0")
HELD_OUT = Sample("serial % 4 = 0")


@pytest.fixture(scope="module")
def rows():
    """Generate data with nulls, a constant and two rare categories. Churn depends on sector and nonlinearly on usage."""
    rng, size = np.random.default_rng(11), 2400
    usage = rng.normal(size=size)
    sector = rng.choice(
        np.array(["btp", "santé", None, "l'art", "mer"]),
        size,
        p=[0.5, 0.39, 0.1, 0.005, 0.005],
    )
    risk = sigmoid(1.5 * usage + usage**2 + 1.5 * (sector == "btp") - 3)
    return pd.DataFrame(
        {
            "client_id": [f"{i:04d}" for i in range(size)],
            "serial": np.arange(size),
            "usage": np.where(rng.random(size) < 0.04, np.nan, 1e6 + usage),
            "seats": rng.poisson(4, size),
            "flat": 0.1,
            "secteur": sector,
            "churn": (rng.random(size) < risk).astype(int),
            "risk": risk,
        }
    )


@pytest.fixture(scope="module")
def study(spark, rows):
    return Study(
        with_folds(spark.createDataFrame(rows).replace(math.nan, None), 1), FEATURES
    )


def build_design_matrix(rows):
    """Build the design matrix for the training rows in pandas, with the intercept column last."""
    numeric = rows[list(FEATURES[:-1])].fillna({"usage": rows.usage.median()})
    sector = rows.secteur.fillna("<manquant>")
    indicators = pd.get_dummies(
        sector.where(
            sector.map(sector.value_counts(normalize=True)) >= 0.01, RARE_CATEGORY
        )
    )
    scaled = ((numeric - numeric.mean()) / numeric.std(ddof=0)).assign(flat=0)
    return np.column_stack([scaled, indicators, np.ones(len(rows))]).astype(float)


def assert_at_optimum(model, learner, rows):
    design = build_design_matrix(rows)
    coefficients = np.array(model.coefficients)
    weights = (
        len(rows) / (2 * rows.churn.map(rows.churn.value_counts()))
        if learner.balanced
        else 1
    )
    gradient = (
        learner.c * design.T @ (weights * (sigmoid(design @ coefficients) - rows.churn))
    )
    assert model.converged
    assert gradient + np.append(coefficients[:-1], 0) == pytest.approx(0, abs=1e-4)


def test_encoding_is_fitted_per_sample(study, rows):
    samples = {
        LEARNING: rows[rows.serial % 4 > 0],
        Sample("serial % 3"): rows.loc[rows.index.repeat(rows.serial % 3)],
        Sample("nvl(usage > 1000001.5, true)"): rows[~(rows.usage <= 1000001.5)],
    }
    for encoding, sample_pdf in zip(
        study.encodings(list(samples)), samples.values(), strict=True
    ):
        imputed = sample_pdf.usage.fillna(sample_pdf.usage.median())
        assert encoding.numeric["usage"] == pytest.approx(
            (sample_pdf.usage.median(), imputed.mean(), imputed.std(ddof=0)), abs=1e-7
        )
        assert encoding.numeric["flat"] == (0.1, 0.1, 1)
        assert encoding.shares["secteur"] == pytest.approx(
            sample_pdf.secteur.fillna("<manquant>")
            .value_counts(normalize=True)
            .to_dict()
        )


def test_rare_categories_are_grouped_and_unseen_categories_map_to_null(spark, study):
    (encoding,) = study.encodings([LEARNING])
    input_df = spark.createDataFrame(
        [("btp",), ("l'art",), (None,), ("espace",)], "secteur string"
    )
    actual = dict(
        input_df.selectExpr("secteur", encoding.expression("secteur")).collect()
    )
    assert actual == {
        "btp": "btp",
        "l'art": RARE_CATEGORY,
        None: "<manquant>",
        "espace": None,
    }


def test_logistic_fits_converge_to_optimum(study, rows):
    learners = [
        Logistic(c, balanced, FEATURES)
        for c, balanced in ((1, True), (0.01, False), (10, False))
    ]
    for learner, model in zip(
        learners,
        study.fit([(learner, LEARNING) for learner in learners]).members,
        strict=True,
    ):
        assert_at_optimum(model, learner, rows[rows.serial % 4 > 0])


def test_warm_started_fits_converge_to_optimum(study, rows):
    learner = Logistic(variables=FEATURES)
    num_fits = MIN_WARM_START_FITS + 1
    fitted = study.fit(
        [(learner, Sample(f"serial >= {40 * i}")) for i in range(num_fits)]
    )
    for i, model in enumerate(fitted.members):
        assert_at_optimum(model, learner, rows[40 * i :])


def test_ridge_matches_normal_equations(study, rows):
    (model,) = study.fit([(Ridge(5.0, FEATURES), Sample(target="risk"))]).members
    design = build_design_matrix(rows)
    penalty = np.diag([5.0] * (design.shape[1] - 1) + [0])
    assert model.coefficients == pytest.approx(
        np.linalg.solve(design.T @ design + penalty, design.T @ rows.risk), abs=1e-7
    )


def test_contributions_sum_to_log_odds(study):
    (model,) = fit_calibrated_models(
        study, Logistic(variables=FEATURES), [FULL_DATA_FOLD], ["served"]
    )["served"]
    served = model.deployed("v1", date(2026, 1, 1))
    log_odds = " + ".join([str(served.base), *map(served.contribution, FEATURES)])
    served_df = study.table.selectExpr(
        "client_id", f"{served.risk(f'({log_odds})')} AS proba"
    )
    assert_same_rows(
        to_pandas(score_calibrated(study.table, [(model, Sample())], ["client_id"])),
        to_pandas(served_df),
    )


@pytest.fixture(scope="module")
def held_out_scores(rows):
    return pd.DataFrame(
        {
            "request": rows.serial % 2,
            "score": rows.risk.round(2),
            "target": rows.churn.astype(float),
        }
    )


def test_sigmoid_calibration_minimises_loss_on_smoothed_targets(spark, held_out_scores):
    curves = fit_sigmoids(spark.createDataFrame(held_out_scores), 2)
    for request, group in held_out_scores.groupby("request"):
        num_pos = group.target.sum()
        num_neg = (1 - group.target).sum()
        error = curves[request](group.score) - np.where(
            group.target, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2)
        )
        assert (error.sum(), error @ group.score) == pytest.approx((0, 0), abs=1e-6)


@pytest.mark.usefixtures("many_partitions")
def test_isotonic_calibration_matches_max_min_formula(spark, held_out_scores):
    curves = fit_isotonics(spark.createDataFrame(held_out_scores), 2)
    for request, group in held_out_scores.groupby("request"):
        score_stats = group.groupby("score").target.agg(["sum", "size"])
        cum_positives, cum_counts = (
            np.r_[0, score_stats[name].cumsum()] for name in score_stats
        )
        expected = [
            max(
                (
                    (cum_positives[i + 1 :] - cum_positives[start])
                    / (cum_counts[i + 1 :] - cum_counts[start])
                ).min()
                for start in range(i + 1)
            )
            for i in range(len(score_stats))
        ]
        assert curves[request](score_stats.index) == pytest.approx(expected)


@pytest.mark.parametrize(
    "learner",
    [Forest(20, 5, variables=FEATURES), Boosted(12, 3, rate=0.3, variables=FEATURES)],
    ids=["forest", "boosted"],
)
def test_tree_models_have_near_optimal_auc_and_consistent_shapley_values(
    study, rows, learner
):
    fitted = study.fit([(learner, LEARNING)])
    scores = to_pandas(
        fitted.score(study.table, [(0, HELD_OUT)], ["client_id", "risk"])
    )
    assert len(scores) == len(rows) // 4
    assert (
        roc_auc(scores.target, scores.proba)
        > roc_auc(scores.target, scores.risk) - 0.05
    )

    explanations = to_pandas(
        fitted.explain(study.table, [(0, HELD_OUT)], ["client_id"])
    )
    assert_same_rows(explanations, scores[["client_id", "proba"]], tolerance=1e-4)
    assert explanations.filter(like="shapley").abs().mean().idxmax() == "shapley_usage"
    assert (explanations.shapley_flat == 0).all()


def test_forest_trees_bootstrap_full_training_set_and_can_grow_deep(spark, study):
    features = ("usage", "seats", "serial", "risk")
    (forest,) = (
        Study(study.table, features)
        .fit([(Forest(4, min_leaf=1, variables=features), LEARNING)])
        .members
    )
    root_counts = (
        forest.exported(spark)
        .where("nodeData.id = 0")
        .selectExpr("nodeData.rawCount")
        .collect()
    )
    assert [count for (count,) in root_counts] == pytest.approx([1800] * 4, rel=0.08)
    assert max(tree.depth for tree in forest.model.trees) > 14


def test_small_boosted_ensemble_is_prefix_of_larger_ensemble(study):
    small = Boosted(3, 2, variables=FEATURES)
    large = Boosted(7, 2, variables=FEATURES)
    single, joint = (
        study.fit([(learner, LEARNING) for learner in learners])
        for learners in ([small], [small, large])
    )
    assert [member.model.getNumTrees for member in joint.members] == [3, 7]
    assert Boosted().estimator(joint.members[0].encoding).getMaxIter() == 300
    assert_same_rows(
        *(
            to_pandas(fitted.score(study.table, [(0, HELD_OUT)], ["client_id"]))
            for fitted in (single, joint)
        )
    )


@pytest.mark.parametrize("regression", [False, True])
def test_forest_scoring_handles_mixed_sizes_and_empty_training_set(study, regression):
    learners = [
        Forest(num_trees, 3, regression=regression, variables=FEATURES)
        for num_trees in (1, 4, 4)
    ]
    folds = [
        Fold(LEARNING, HELD_OUT),
        Fold(LEARNING, HELD_OUT),
        Fold(Sample("false"), HELD_OUT),
    ]
    distinct_counts = (
        to_pandas(study.scores(list(zip(learners, folds, strict=True))))
        .groupby("request")
        .proba.nunique()
    )
    assert distinct_counts[2] == 1 < distinct_counts[0] <= 8 < distinct_counts[1]


def test_shapley_values_match_brute_force():
    rng, features = np.random.default_rng(4), "abcd"
    encoding = Encoding(200, 0, dict.fromkeys(features, (0, 0, 1)), {})
    design = rng.normal(size=(5, 200)).astype("f4")
    # Two synthetic perfect binary trees of depth four, with features repeated along a path.
    nodes = np.zeros(62, shapley.NODE_DTYPE)
    roots = [0, 31]
    nodes["column"], nodes["threshold"], nodes["value"] = rng.integers(
        4, size=62
    ), *rng.normal(size=(2, 62))
    for root, offset in product(roots, reversed(range(31))):
        children = root + (
            np.array([2 * offset + 1, 2 * offset + 2])
            if offset < 15
            else np.array([offset, offset])
        )
        nodes["children"][root + offset] = children
        nodes["cover"][root + offset] = nodes["cover"][children].sum() or rng.integers(
            1, 9
        )

    def expectation(node_id, row, subset):
        node = nodes[node_id]
        if node["children"][0] == node_id:
            return float(node["value"])
        if node["column"] in subset:
            return expectation(
                node["children"][int(row[node["column"]] > node["threshold"])],
                row,
                subset,
            )
        return (
            sum(
                nodes["cover"][child] * expectation(child, row, subset)
                for child in node["children"]
            )
            / node["cover"]
        )

    def compute_reference_shapley(row, feature):
        return sum(
            (
                expectation(root, row, {*subset, feature})
                - expectation(root, row, subset)
            )
            / (4 * math.comb(3, size))
            for size in range(4)
            for subset in combinations(set(range(4)) - {feature}, size)
            for root in roots
        )

    expected = [
        [compute_reference_shapley(row, feature) for row in design.T[:6]]
        for feature in range(4)
    ]
    assert shapley.compute_shapley_values(nodes, roots, design, encoding)[
        :4, :6
    ] == pytest.approx(np.array(expected), abs=1e-5)


@pytest.mark.parametrize(
    "learner",
    [Logistic(variables=FEATURES), Forest(6, 3, variables=FEATURES)],
    ids=["logistic", "forest"],
)
def test_save_load_round_trip_preserves_scores(spark, study, tmp_path, learner):
    (model,) = fit_calibrated_models(study, learner, [FULL_DATA_FOLD], ["isotonic"])[
        "isotonic"
    ]
    registry = Folder(spark, str(tmp_path))
    save_model(registry, "risk", model, {})
    before, after = (
        to_pandas(
            score_calibrated(study.table, [(scoring_model, HELD_OUT)], ["client_id"])
        )
        for scoring_model in (model, load_model(registry, "risk"))
    )
    assert_same_rows(after, before)
    risk_df = load_risk_model(registry, "risk").with_risk(
        study.table.where(HELD_OUT.rows), "proba"
    )
    assert_same_rows(to_pandas(risk_df), before[["client_id", "proba"]])
    assert before.proba.mean() == pytest.approx(before.target.mean(), abs=0.04)


def test_modified_tree_files_raise_integrity_error(spark, study, tmp_path):
    registry = Folder(spark, str(tmp_path))
    save_model(
        registry, "risk", study.fit([(Forest(4, 2, variables=FEATURES), LEARNING)]), {}
    )
    part_file = next(tmp_path.glob("trees-*/data/*.parquet"))
    shutil.copy(part_file, part_file.with_name("again.parquet"))
    with pytest.raises(IntegrityError):
        load_model(registry, "risk")


@pytest.mark.parametrize(
    "learner",
    [Logistic(variables=FEATURES), Forest(5, 6, variables=FEATURES)],
    ids=["logistic", "forest"],
)
def test_rare_category_lookup_table_gives_same_scores_as_inline_list(
    study, monkeypatch, learner
):
    # Assign one of 500 synthetic rare sectors to a third of the rows. Some appear only in the held-out set.
    df = with_sql_columns(
        study.table,
        secteur="IF(serial % 3 = 0, concat('niche ', pmod(hash(serial), 500)), secteur)",
    )
    trials = [(learner, Fold(LEARNING, HELD_OUT))]
    inline_scores = to_pandas(Study(df, FEATURES).scores(trials, ["client_id"]))
    monkeypatch.setattr("holdfast.learning.encoding.LISTED_CATEGORIES", 50)
    lookup_study = Study(df, FEATURES)
    assert_same_rows(
        to_pandas(lookup_study.scores(trials, ["client_id"])), inline_scores
    )
    assert set(lookup_study.encodings([LEARNING])[0].shares["secteur"]) == {
        "btp",
        "santé",
        "<manquant>",
        RARE_CATEGORY,
    }
