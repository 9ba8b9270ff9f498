"""Random forests and gradient-boosted trees, trained by Spark ML on the full training set and scored in the JVM."""

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from threading import Lock

from py4j.java_collections import JavaArray
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.functions.sql import literal
from holdfast.learning import blocks
from holdfast.learning.blocks import DONOR_PREFIX, ScoringRequests, Sample, join_lookups
from holdfast.learning.encoding import Encoding, Fit
from holdfast.learning.shapley import ShapleyExplainer
from holdfast.learning.tree_learners import MAX_TREE_DEPTH, Boosted, Forest
from holdfast.learning.tree_tops import truncate_forest
from holdfast.operators.frames import (
    aggregate,
    with_sql_columns,
    get_num_partitions,
    union_all,
)
from holdfast.schema import ID
from holdfast.session import map_concurrently, materialise
from holdfast.sources.folders import resolve_output_folder

# Target rows per task. Every task returns statistics for every node being split, so small tasks are mostly overhead.
TASK_ROWS = 100_000
# Maximum rows per task, since Spark ML caches each partition as a single block.
MOST_TASK_ROWS = 500_000
# Maximum number of concurrent fits, and the driver heap to budget for each potential leaf of their trees.
MOST_FITS = 32
LEAF_BYTES = 1500
# Batch size for Shapley explanations. Larger batches let more rows share each computation.
MAX_EXPLAINED_ROWS = 50_000
# Leaf budget per subforest. Spark ML holds the trees on the driver and sends them to the executors on every pass.
GROVE_LEAVES = 300_000
# Every task loads all models in its stage. Requests get a stage each above this limit (above one for large forests).
MODELS_PER_STAGE = policy.FOLDS
# Spark ML adds the partition index to the seed, so subforest seeds must be far apart.
_SEED_STRIDE = 1_000_003
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# Sum as decimal so the result does not depend on the order in which subforest scores arrive.
_SUBFOREST_MEAN_EXPR = (
    "double(sum(CAST(proba * _trees AS decimal(38, 18)))) / sum(_trees)"
)


@dataclass(frozen=True)
class Ensemble:
    """A fitted model and its feature encoding. With no training rows, ``model`` is None and predictions are 0."""

    learner: Forest | Boosted
    encoding: Encoding
    model: Model | None

    @classmethod
    def fit(
        cls,
        table: DataFrame,
        learner: Forest | Boosted,
        sample: Sample,
        encoding: Encoding,
        at_once: int = 1,
    ) -> "Ensemble":
        """Train on every row in a sample of a materialised table, as one of ``at_once`` fits sharing the cores."""
        if not encoding.rows:
            return cls(learner, encoding, None)
        subforests = train_subforests(
            table, Fit(learner, sample, encoding), lambda subforest: subforest, at_once
        )
        if len(subforests) == 1:
            return subforests[0]
        trees = [
            tree
            for subforest in subforests
            for tree in subforest.model._java_obj.trees()
        ]
        tree_class = getattr(table.sparkSession._jvm, trees[0].getClass().getName())
        return subforests[0]._with_trees(
            learner, JavaWrapper._new_java_array(trees, tree_class)
        )

    def first(self, trees: int) -> "Ensemble":
        """Return an ensemble containing only the first ``trees`` trees."""
        learner = replace(self.learner, trees=trees)
        model = self.model
        if model is None or learner == self.learner:
            return replace(self, learner=learner)
        java_model = model._java_obj
        weights = (
            [java_model.treeWeights()[:trees]] if isinstance(learner, Boosted) else []
        )
        return self._with_trees(learner, java_model.trees()[:trees], *weights)

    def down_to(self, depth: int | None) -> "Ensemble":
        """Return an ensemble with its trees truncated to ``depth``. Only forests support changing the depth."""
        learner = replace(self.learner, depth=depth)
        if self.model is None or learner == self.learner:
            return replace(self, learner=learner)
        if all(
            tree.depth() <= _get_max_depth(learner)
            for tree in self.model._java_obj.trees()
        ):
            return replace(self, learner=learner)
        return Ensemble(
            learner,
            self.encoding,
            truncate_forest(SparkSession.active(), self.model, depth),
        )

    def scored(self, rows: DataFrame) -> DataFrame:
        """Add a ``proba`` column holding the positive-class probability, or the predicted value for regression."""
        encoded_df = rows if self.model is None else _with_features(rows, self.encoding)
        return self.predicted(encoded_df).select(*rows.columns, "proba")

    def predicted(self, encoded_df: DataFrame) -> DataFrame:
        """Like ``scored``, for rows that already have a ``features`` column."""
        if self.model is None:
            return encoded_df.withColumn("proba", F.lit(0.0))
        prediction = (
            F.col("prediction")
            if _is_regression_forest(self.learner)
            else vector_to_array(F.col("probability"))[1]
        )
        return self.model.transform(encoded_df).select(
            *encoded_df.columns, prediction.alias("proba")
        )

    def exported(self, spark: SparkSession) -> DataFrame:
        """Save the model and read back the nodes of all trees in Spark ML's persistence format."""
        folder = resolve_output_folder(spark, None, "ensemble")
        self.model.save(folder.path)
        return spark.read.parquet(folder.locate("data"))

    def _with_trees(
        self, learner: Forest | Boosted, trees: JavaArray, *weights: JavaArray
    ) -> "Ensemble":
        java_model = self.model._java_obj
        num_classes_args = [] if _is_regression_forest(learner) else [2]
        model_class = getattr(
            SparkSession.active()._jvm, java_model.getClass().getName()
        )
        model = model_class(
            java_model.uid(),
            trees,
            *weights,
            java_model.numFeatures(),
            *num_classes_args,
        )
        if isinstance(learner, Forest):
            # Regression predictions are divided by numTrees, which the constructor leaves at its default.
            model.set(model.numTrees().w(len(trees)))
        return Ensemble(learner, self.encoding, learner.model_type(model))


@dataclass(frozen=True)
class Ensembles:
    """A collection of fitted ensembles with the same scoring interface as ``LinearModels``."""

    members: Sequence[Ensemble]

    def only(self, indices: Sequence[int]) -> "Ensembles":
        """Return the members at the given indices, reindexed from zero."""
        return Ensembles([self.members[index] for index in indices])

    def score(
        self, table: DataFrame, requests: ScoringRequests, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Score each (member, sample) request, returning ``request``, ``target``, ``proba`` and ``keep`` columns."""

        def score_one(request_id: int) -> DataFrame:
            member_index, sample = requests[request_id]
            return _score_request(
                self.members[member_index], table, request_id, sample, keep
            )

        has_large_forest = any(
            get_subforest_size(member.learner, member.encoding.rows)
            < member.learner.trees
            for member in self.members
        )
        if len(requests) <= (1 if has_large_forest else MODELS_PER_STAGE):
            return union_all(map(score_one, range(len(requests))))
        score_dfs = map_concurrently(
            lambda request_id: materialise(score_one(request_id)), range(len(requests))
        )
        return union_all(score_dfs).coalesce(get_num_partitions(table.sparkSession))

    def log_odds(
        self, table: DataFrame, requests: ScoringRequests, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``score``, but return log-odds as ``score``, smoothed to stay finite at probabilities of 0 and 1."""
        return with_sql_columns(
            self.score(table, requests, keep),
            score="ln((proba + 1e-6) / (1 - proba + 1e-6))",
        ).drop("proba")

    def score_swapped(
        self, table: DataFrame, requests: ScoringRequests, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``score``, adding a ``swapped_<variable>`` score per variable, using the donor row's value for it.

        Rows must have donor columns and be uniquely identified by the ID and ``keep`` columns.
        """
        encoding = self.members[0].encoding
        key_columns = list(dict.fromkeys([ID, *keep]))
        variants = table.selectExpr(
            "*", f"explode(sequence(0, {len(encoding.variables)})) AS variant"
        )
        swaps = {
            name: f"IF(variant = {i}, {DONOR_PREFIX}{name}, {name})"
            for i, name in enumerate(encoding.variables)
        }
        scores = self.score(
            with_sql_columns(variants, **swaps), requests, [*key_columns, "variant"]
        )
        outputs = {
            name: f"max(IF(variant = {i}, proba, NULL))"
            for i, name in enumerate(encoding.swap_outputs)
        }
        return aggregate(scores, [*key_columns, "request", "target"], **outputs).select(
            *keep, "request", "target", *outputs
        )

    def explain(
        self, table: DataFrame, requests: ScoringRequests, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``score``, adding ``base`` and a ``shapley_<variable>`` per variable. Members must share variables.

        These columns sum to the probability for a forest, and to the log-odds for a boosted model.
        """
        explainers = map_concurrently(
            lambda request: _build_explainer(
                table.sparkSession, self.members[request[0]]
            ),
            requests,
        )
        outputs = [
            *(f"shapley_{name}" for name in self.members[0].encoding.variables),
            "base",
            "proba",
        ]
        explainer_requests = [
            (explainer, sample)
            for explainer, (_, sample) in zip(explainers, requests, strict=True)
        ]
        return blocks.score(
            table, explainer_requests, keep, outputs, block_rows=MAX_EXPLAINED_ROWS
        )


@dataclass(frozen=True)
class StoredForest:
    """A large saved forest, loaded a few subforests at a time. ``groves`` holds each subforest's learner and path."""

    encoding: Encoding
    groves: Sequence[tuple[Forest, str]]

    def score(
        self, table: DataFrame, requests: ScoringRequests, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``Ensembles.score``, with this forest as the only member."""
        scoring_df = _prepare_scoring_data(
            table,
            self.encoding,
            dict(enumerate(sample for _, sample in requests)),
            keep,
        )
        indexed_df = materialise(
            scoring_df.withColumn("_row", F.monotonically_increasing_id())
        )
        if indexed_df.isEmpty():
            return indexed_df.selectExpr(*keep, "request", "target", "0D AS proba")
        encoded_df = _limit_partitions(indexed_df.select("_row", "features"))

        def score_subforest(learner: Forest, path: str) -> DataFrame:
            subforest = Ensemble(learner, self.encoding, learner.model_type.load(path))
            return materialise(
                subforest.predicted(encoded_df).drop("features")
            ).withColumn("_trees", F.lit(learner.trees))

        learners, paths = zip(*self.groves, strict=True)
        parallelism = get_fit_parallelism(
            table.sparkSession,
            [Fit(learner, Sample(), self.encoding) for learner in learners],
        )
        scores = union_all(
            map_concurrently(score_subforest, learners, paths, at_once=parallelism)
        )
        mean_scores = aggregate(scores, ["_row"], proba=_SUBFOREST_MEAN_EXPR)
        return materialise(
            indexed_df.drop("features").join(mean_scores, "_row").drop("_row")
        )


def fit_ensembles(table: DataFrame, fits: Sequence[Fit]) -> Ensembles:
    """Fit the learners concurrently, each on its own sample of a materialised table."""
    groups = _group_nested_fits(fits)
    parallelism = get_fit_parallelism(
        table.sparkSession, list(map(_get_largest_fit, groups))
    )
    trained_groups = map_concurrently(
        lambda alike: _train_nested_fits(table, alike, parallelism),
        groups,
        at_once=parallelism,
    )
    members = {
        index: member for group in trained_groups for index, member in group.items()
    }
    return Ensembles([members[index] for index in range(len(fits))])


def fit_and_score(
    table: DataFrame,
    fits: Sequence[Fit],
    requests: ScoringRequests,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Fit the learners and score the requests, releasing each model once its scores are materialised.

    A forest averages independent trees, so a large one is trained and scored as concurrent *subforests*, each using
    the full training set and its own seed. Their scores are aggregated by the ID and ``keep`` columns, which must
    uniquely identify each row.
    """
    groups = [
        _SharedSubforests(table, fit_group, requests, keep)
        for fit_group in _group_nested_fits(fits)
    ]
    parallelism = get_fit_parallelism(
        table.sparkSession, [fit for group in groups for fit in group.fits.values()]
    )
    steps = [
        partial(group.grow, start, parallelism)
        for group in groups
        for start in group.fits
    ]
    return union_all(
        scores
        for scores in map_concurrently(operator.call, steps, at_once=parallelism)
        if scores is not None
    )


def train_subforests[Kept](
    table: DataFrame, fit: Fit, callback: Callable[[Ensemble], Kept], fits: int = 1
) -> list[Kept]:
    """Train a fit's subforests concurrently on the full training set, keeping only the ``callback`` result for each.

    ``fits`` is the number of concurrent fits sharing the cores.
    """
    subforest_specs = list(split_into_subforests(fit).values())
    parallelism = math.ceil(
        get_fit_parallelism(table.sparkSession, subforest_specs * fits) / fits
    )
    train_df = _prepare_training_data(table, *fit, parallelism * fits)

    def train_subforest(spec: Fit) -> Kept:
        return callback(
            Ensemble(
                spec.learner,
                fit.encoding,
                spec.learner.estimator(fit.encoding).fit(train_df),
            )
        )

    return map_concurrently(train_subforest, subforest_specs, at_once=parallelism)


class _SharedSubforests:
    """Subforests shared by a group of nested fits. ``fits`` holds their specs, keyed by first tree index.

    The first subforest to start materialises the shared inputs. The last to finish merges the scores and releases
    the intermediate data.
    """

    def __init__(
        self,
        table: DataFrame,
        alike: dict[int, Fit],
        requests: ScoringRequests,
        keep: Sequence[str],
    ):
        self.fits = split_into_subforests(_get_largest_fit(alike))
        self._requests = {
            request_id: (alike[index].learner, sample)
            for request_id, (index, sample) in enumerate(requests)
            if index in alike
        }
        self._table = table
        self._keep = keep
        self._row = list(dict.fromkeys([ID, *keep]))
        self._lock = Lock()
        self._inputs = None
        self._scores = []

    def grow(self, start: int, at_once: int) -> DataFrame | None:
        """Train and score one subforest. Return the merged scores if it is the last to finish, otherwise None."""
        with self._lock:
            self._inputs = self._inputs or self._prepared(at_once)
        scores = self._grown_and_scored(start)
        with self._lock:
            self._scores.append(scores)
            if len(self._scores) < len(self.fits):
                return None
        all_scores, self._inputs, self._scores = union_all(self._scores), None, []
        columns = [*self._keep, "request", "target", "proba"]
        if len(self.fits) == 1:
            return all_scores.select(*columns)
        return materialise(
            aggregate(
                all_scores,
                [*self._row, "request", "target"],
                proba=_SUBFOREST_MEAN_EXPR,
            ).select(*columns)
        )

    def _prepared(self, at_once: int) -> tuple:
        """Return each subforest's estimator, the training data, and the encoded scoring data for all requests."""
        encoding = self.fits[0].encoding
        samples = {
            request_id: sample for request_id, (_, sample) in self._requests.items()
        }
        scoring_df = _prepare_scoring_data(self._table, encoding, samples, self._row)
        if not encoding.rows:
            return {}, None, scoring_df
        scoring_df = _limit_partitions(scoring_df)
        estimators = {
            start: fit.learner.estimator(encoding) for start, fit in self.fits.items()
        }
        train_df = _prepare_training_data(self._table, *self.fits[0], at_once)
        return (
            estimators,
            train_df,
            materialise(scoring_df) if len(self.fits) > 1 else scoring_df,
        )

    def _grown_and_scored(self, start: int) -> DataFrame:
        (learner, _, encoding), (estimators, train_df, scoring_df) = (
            self.fits[start],
            self._inputs,
        )
        subforest = Ensemble(
            learner, encoding, estimators[start].fit(train_df) if estimators else None
        )
        requests_by_depth: dict[int | None, dict[int, list[int]]] = {}
        for request_id, (request_learner, _) in self._requests.items():
            if request_learner.trees > start:
                requests_by_depth.setdefault(request_learner.depth, {}).setdefault(
                    min(request_learner.trees - start, learner.trees), []
                ).append(request_id)
        score_dfs = []
        for depth, requests_by_num_trees in requests_by_depth.items():
            truncated = subforest.down_to(depth)
            for num_trees, request_ids in requests_by_num_trees.items():
                scores = truncated.first(num_trees).predicted(
                    scoring_df.filter(F.col("request").isin(request_ids))
                )
                score_dfs.append(scores.withColumn("_trees", F.lit(num_trees)))
        return materialise(union_all(score_dfs).drop("features"))


def get_fit_parallelism(spark: SparkSession, fits: Sequence[Fit]) -> int:
    """Return the number of concurrent fits needed to saturate the cores with large tasks, subject to driver memory.

    A fit waits on the driver between passes, so the cores are oversubscribed. Fits are spread evenly across waves
    to avoid an underused final wave.
    """
    tasks_per_fit = (
        max(math.ceil(fit.encoding.rows / MOST_TASK_ROWS) for fit in fits) or 1
    )
    num_waves = (
        len(fits)
        // math.ceil(1.5 * spark.sparkContext.defaultParallelism / tasks_per_fit)
        or 1
    )
    max_leaves = (
        max(
            fit.learner.trees * _estimate_max_leaves(fit.learner, fit.encoding.rows)
            for fit in fits
        )
        or 1
    )
    max_fits_in_memory = int(
        spark._jvm.Runtime.getRuntime().maxMemory() / (LEAF_BYTES * max_leaves)
    )
    return min(
        math.ceil(len(fits) / num_waves),
        max(max_fits_in_memory, policy.FOLDS),
        MOST_FITS,
    )


def split_into_subforests(fit: Fit) -> dict[int, Fit]:
    """Split a fit into subforest specs, keyed by first tree index."""
    learner = fit.learner
    size = get_subforest_size(fit.learner, fit.encoding.rows)
    subforest_specs = {}
    for start in range(0, learner.trees, size):
        subforest_learner = replace(
            learner,
            trees=min(size, learner.trees - start),
            seed=learner.seed + start * _SEED_STRIDE,
        )
        subforest_specs[start] = fit._replace(learner=subforest_learner)
    return subforest_specs


def get_subforest_size(learner: Forest | Boosted, rows: float) -> int:
    """Return the number of trees per subforest. Boosted models are never split, as their trees depend on each other."""
    if isinstance(learner, Boosted) or not rows:
        return learner.trees
    return min(
        learner.trees, math.ceil(GROVE_LEAVES / _estimate_max_leaves(learner, rows))
    )


def _estimate_max_leaves(learner: Forest | Boosted, rows: float) -> float:
    min_leaf_rows = learner.min_leaf if isinstance(learner, Forest) else 1
    return min(rows / min_leaf_rows, 2 ** _get_max_depth(learner))


def _get_max_depth(learner: Forest | Boosted) -> int:
    return learner.depth or MAX_TREE_DEPTH


def _group_nested_fits(fits: Sequence[Fit]) -> list[dict[int, Fit]]:
    """Group fits, keyed by index, so that every model in a group can be derived from the largest.

    Fits in a group differ only in tree count. Forests may also differ in depth if their subforest sizes match,
    because they then sample the same rows.
    """
    by_settings: dict[tuple, dict[int, Fit]] = {}
    for index, fit in enumerate(fits):
        by_settings.setdefault((replace(fit.learner, trees=0), fit.sample), {})[
            index
        ] = fit
    groups: dict[tuple, dict[int, Fit]] = {}
    for fit_group in by_settings.values():
        learner, sample, encoding = _get_largest_fit(fit_group)
        learner_key = (
            replace(learner, depth=None) if isinstance(learner, Forest) else learner
        )
        groups.setdefault(
            (learner_key, get_subforest_size(learner, encoding.rows), sample), {}
        ).update(fit_group)
    return list(groups.values())


def _get_largest_fit(alike: dict[int, Fit]) -> Fit:
    return max(
        alike.values(), key=lambda fit: (fit.learner.trees, _get_max_depth(fit.learner))
    )


def _train_nested_fits(
    table: DataFrame, alike: dict[int, Fit], at_once: int
) -> dict[int, Ensemble]:
    """Train only the largest model in a group, and derive the others by truncating its tree count and depth."""
    largest = Ensemble.fit(table, *_get_largest_fit(alike), at_once)
    return {
        index: largest.first(fit.learner.trees).down_to(fit.learner.depth)
        for index, fit in alike.items()
    }


def _prepare_training_data(
    table: DataFrame,
    learner: Forest | Boosted,
    sample: Sample,
    encoding: Encoding,
    at_once: int,
) -> DataFrame:
    """Encode the training rows and coalesce to the fit's share of the cores, within the partition size limits."""
    cores_per_fit = math.ceil(
        table.sparkSession.sparkContext.defaultParallelism / at_once
    )
    num_partitions = max(
        min(cores_per_fit, math.ceil(encoding.rows / TASK_ROWS)),
        math.ceil(encoding.rows / MOST_TASK_ROWS),
    )
    negative_weight, positive_weight = map(literal, learner.class_weights(encoding))
    train_df = _with_features(table.filter(f"boolean({sample.rows})"), encoding).select(
        "features",
        F.expr(f"double({sample.target})").alias(
            "label",
            metadata={} if _is_regression_forest(learner) else _BINARY_LABEL_METADATA,
        ),
        F.expr(
            f"int({sample.rows}) * IF(double({sample.target}) = 0, {negative_weight}, {positive_weight}) AS weight"
        ),
    )
    # Truncate the lineage: a fit runs one job per tree level, and each would otherwise carry the whole query plan.
    return materialise(train_df.coalesce(num_partitions))


def _prepare_scoring_data(
    table: DataFrame,
    encoding: Encoding,
    samples: Mapping[int, Sample],
    keep: Sequence[str],
) -> DataFrame:
    """Union the rows of each request's sample, encoding their features unless the training set was empty."""

    def select_request_rows(request_id: int, sample: Sample) -> DataFrame:
        sample_df = table.filter(f"boolean({sample.rows})")
        columns = [
            *keep,
            f"{request_id} AS request",
            f"double({sample.target}) AS target",
        ]
        if not encoding.rows:
            return sample_df.selectExpr(*columns)
        return _with_features(sample_df, encoding).selectExpr(*columns, "features")

    return union_all(
        select_request_rows(request_id, sample)
        for request_id, sample in samples.items()
    )


def _limit_partitions(scoring_df: DataFrame) -> DataFrame:
    """Coalesce to a few partitions, since every task loads the whole subforest.

    Target at least two, because Spark runs a union of single-partition DataFrames as one task.
    """
    return scoring_df.coalesce(max(math.ceil(scoring_df.count() / TASK_ROWS), 2))


def _is_regression_forest(learner: Forest | Boosted) -> bool:
    return isinstance(learner, Forest) and learner.regression


def _with_features(rows: DataFrame, encoding: Encoding) -> DataFrame:
    feature_array = F.expr(encoding.row_expression())
    return join_lookups(rows, encoding.lookups()).withColumn(
        "features", array_to_vector(feature_array)
    )


def _score_request(
    member: Ensemble,
    table: DataFrame,
    request: int,
    sample: Sample,
    keep: Sequence[str],
) -> DataFrame:
    scored_df = member.scored(table.filter(f"boolean({sample.rows})"))
    return scored_df.selectExpr(
        *keep, f"{request} AS request", f"double({sample.target}) AS target", "proba"
    )


def _build_explainer(spark: SparkSession, member: Ensemble) -> ShapleyExplainer:
    """Build a Shapley explainer from the ensemble's tree nodes.

    A classification forest's leaves hold the weights of both classes. A boosted model's margin is half its log-odds.
    """
    if member.model is None:
        return ShapleyExplainer.of(spark, None, [], member.encoding, log_odds=False)
    is_boosted = isinstance(member.learner, Boosted)
    num_trees = member.model.getNumTrees
    has_regression_trees = is_boosted or _is_regression_forest(member.learner)
    cover = (
        "impurityStats[0]"
        if has_regression_trees
        else "(impurityStats[0] + impurityStats[1])"
    )
    nodes = (
        member.exported(spark)
        .select("treeID", "nodeData.*")
        .selectExpr(
            *(
                "treeID AS tree",
                "id",
                "leftChild",
                "rightChild",
                "split.featureIndex AS column",
            ),
            "nvl(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
            f"{'prediction' if has_regression_trees else f'nvl(try_divide(impurityStats[1], {cover}), 0D)'} AS value",
            f"{cover} AS cover",
        )
    )
    tree_weights = (
        [2 * weight for weight in member.model.treeWeights]
        if is_boosted
        else [1 / num_trees] * num_trees
    )
    return ShapleyExplainer.of(
        spark, nodes, tree_weights, member.encoding, log_odds=is_boosted
    )
