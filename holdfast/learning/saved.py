"""Save fitted models to the model registry and load them back."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from holdfast.errors import DataError, IntegrityError
from holdfast.learning.blocks import UNLABELLED, Sample
from holdfast.learning.calibrated import CalibratedModel, score_calibrated
from holdfast.learning.calibration import Isotonic, Sigmoid
from holdfast.learning.encoding import Encoding, Fit, copy_category_table
from holdfast.learning.ensembles import (
    Ensemble,
    Ensembles,
    StoredForest,
    split_into_subforests,
    train_subforests,
)
from holdfast.learning.linear import LinearModel, LinearModels
from holdfast.learning.study import Fitted, Learner, Study
from holdfast.learning.tree_learners import Boosted, Forest
from holdfast.operators.fingerprints import content_fingerprint
from holdfast.operators.scoring import RiskModel, ServedModel
from holdfast.session import map_concurrently
from holdfast.sources.folders import Folder
from holdfast.sources.registry import ModelRegistry

_SERIALIZABLE_TYPES = {
    cls.__name__: cls for cls in (Forest, Boosted, Sigmoid, Isotonic)
}


@dataclass(frozen=True)
class RegisteredModel:
    """Adapts a calibrated churn model of any family to the ``RiskModel`` interface."""

    version_modele: str
    model: CalibratedModel

    def with_risk(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each account's churn probability as ``output_col``."""
        scores_df = score_calibrated(df, [(self.model, UNLABELLED)], df.columns)
        return scores_df.selectExpr(*df.columns, f"proba AS {output_col}")


def save_model(
    registry: Folder,
    name: str,
    model: CalibratedModel | Fitted,
    model_card: dict,
    alias: str | None = None,
) -> dict:
    """Register a model and its model card. Trees are saved alongside in Spark ML format and fingerprinted."""
    fitted, document = model, {}
    if isinstance(model, CalibratedModel):
        fitted = model.fitted.only([model_idx for model_idx, _ in model.copies])
        document["maps"] = [
            _serialize_settings(calibrator) for _, calibrator in model.copies
        ]
    members = [
        replace(member, encoding=member.encoding.kept_in(registry))
        for member in fitted.members
    ]
    if isinstance(fitted, LinearModels):
        family, document["linear"] = (
            "logistic" if members[0].logistic else "ridge"
        ), list(map(asdict, members))
    else:
        family = type(members[0].learner).__name__.lower()
        document["ensembles"] = map_concurrently(
            lambda member: _save_trees(registry, member), members
        )
    return ModelRegistry(registry).save(
        name, document, model_card, alias, family, members[0].encoding.variables
    )


def fit_and_save(
    registry: Folder,
    name: str,
    study: Study,
    learner: Learner,
    sample: Sample,
    model_card: dict,
) -> dict:
    """Fit and register one model. To bound memory, a large forest is saved subforest by subforest as it is trained."""
    fit = Fit(learner, sample, study.encodings([sample])[0].only(learner.variables))
    if not isinstance(learner, Forest) or len(split_into_subforests(fit)) == 1:
        return save_model(registry, name, study.fit([(learner, sample)]), model_card)
    encoding = fit.encoding.kept_in(registry)
    subforests = train_subforests(
        study.table,
        fit,
        lambda subforest: _save_trees(registry, replace(subforest, encoding=encoding)),
    )
    return ModelRegistry(registry).save(
        name, {"groves": subforests}, model_card, None, "forest", encoding.variables
    )


def save_served_model(
    registry: Folder,
    name: str,
    model: ServedModel,
    model_card: dict,
    alias: str | None = None,
) -> dict:
    """Register a linear model in its serving format, along with its category table if it has one."""
    document = asdict(model)
    variables = {term.variable for term in model.termes}
    if model.crowded:
        document["seen_table"] = copy_category_table(model.seen_table, registry)
    else:
        # The registry identifies a model by its document hash, so drop unused fields to keep the hash stable.
        del document["crowded"], document["seen_table"], document["seen_as"]
    return ModelRegistry(registry).save(
        name, document, model_card, alias, "logistic", variables
    )


def load_model(
    registry: Folder, alias_or_name: str
) -> CalibratedModel | Fitted | StoredForest | ServedModel:
    """Load a registered model, raising an error if its file or trees have changed since registration."""
    document = ModelRegistry(registry).load(alias_or_name)
    if "termes" in document:
        return ServedModel.from_record(document)
    if subforests := document.get("groves"):
        learner_paths = map_concurrently(
            lambda subforest: (
                _untagged(subforest["learner"]),
                _get_verified_path(registry, subforest),
            ),
            subforests,
        )
        return StoredForest(Encoding(**subforests[0]["encoding"]), learner_paths)
    if "linear" in document:
        fitted = LinearModels(
            [LinearModel.from_document(member) for member in document["linear"]]
        )
    else:
        fitted = Ensembles(
            map_concurrently(
                lambda member: _load_trees(registry, member), document["ensembles"]
            )
        )
    return (
        CalibratedModel(fitted, list(enumerate(map(_untagged, document["maps"]))))
        if "maps" in document
        else fitted
    )


def load_risk_model(registry: Folder, alias_or_name: str) -> RiskModel:
    """Load a registered churn model as a ``RiskModel``, regardless of which job trained it."""
    model = load_model(registry, alias_or_name)
    if isinstance(model, CalibratedModel):
        return RegisteredModel(
            ModelRegistry(registry).entry(alias_or_name)["version_modele"], model
        )
    if not isinstance(model, ServedModel):
        raise DataError(f"'{alias_or_name}' is not a calibrated churn model")
    return model


def _save_trees(registry: Folder, ensemble: Ensemble) -> dict:
    document = {
        "learner": _serialize_settings(ensemble.learner),
        "encoding": asdict(ensemble.encoding),
        "trees": None,
    }
    if ensemble.model is not None:
        document["trees"] = content_fingerprint(ensemble.exported(registry.spark))
        if not (folder := _get_trees_folder(registry, document)).exists():
            ensemble.model.save(folder.path)
    return document


def _load_trees(registry: Folder, document: dict) -> Ensemble:
    learner = _untagged(document["learner"])
    model = (
        learner.model_type.load(_get_verified_path(registry, document))
        if document["trees"]
        else None
    )
    return Ensemble(learner, Encoding(**document["encoding"]), model)


def _get_verified_path(registry: Folder, document: dict) -> str:
    folder = _get_trees_folder(registry, document)
    if (
        content_fingerprint(registry.spark.read.parquet(folder.locate("data")))
        != document["trees"]
    ):
        raise IntegrityError(
            f"the trees in {folder.path} have changed since they were registered"
        )
    return folder.path


def _get_trees_folder(registry: Folder, document: dict) -> Folder:
    return registry / f"trees-{document['trees'][:12]}"


def _serialize_settings(settings: Forest | Boosted | Sigmoid | Isotonic) -> dict:
    return {"kind": type(settings).__name__, "fields": asdict(settings)}


def _untagged(document: dict) -> Forest | Boosted | Sigmoid | Isotonic:
    return _SERIALIZABLE_TYPES[document["kind"]](**document["fields"])
