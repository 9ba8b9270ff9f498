"""Access to the input tables in a data directory and the derived views shared by most jobs."""

from collections.abc import Callable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import DataError
from holdfast.functions import cells
from holdfast.learning.saved import load_risk_model
from holdfast.operators import cleaning, enrichment
from holdfast.operators.drift import ReferenceProfile
from holdfast.operators.frames import collect_small, with_sql_columns, union_all
from holdfast.operators.scoring import RiskModel, ServedModel
from holdfast.schema import ID, LABEL, MONTH
from holdfast.session import map_concurrently, materialise
from holdfast.sources import tables
from holdfast.sources.folders import Folder
from holdfast.sources.registry import CHAMPION, ModelRegistry

IS_LABELLED = f"{LABEL} IN (0, 1)"


class Portfolio:
    """Reads input tables from ``data_dir``. A keyword argument named after a table overrides its path.

    If ``registry`` is set, models are loaded from that model registry instead of ``served_models``. ``month``
    (e.g. ``2026-01``) selects a single batch, or supplies the month for a batch with no ``mois_lot`` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        registry: str | None = None,
        month: str | None = None,
        **paths: str | None,
    ):
        self.spark = spark
        self._data_dir = str(data_dir)
        self.registry = (
            ModelRegistry(Folder(spark, str(registry))) if registry else None
        )
        self._month = month and date.fromisoformat(f"{str(month)[:7]}-01")
        self._paths = paths

    def path(self, name: str) -> str:
        """Resolve the path of a table."""
        return str(
            self._paths.get(name) or tables.locate(self.spark, self._data_dir, name)
        )

    def table(self, name: str, **csv_options) -> DataFrame:
        """Read a table without transforming it."""
        return tables.read_table(
            self.spark, self.path(name), tables.SCHEMAS.get(name), **csv_options
        )

    @cached_property
    def export(self) -> DataFrame:
        """The raw rows of the labelled export."""
        return self._delivery("account_export")

    @cached_property
    def batches(self) -> DataFrame:
        """The raw rows of the monthly batches, with their month."""
        raw_df = self._delivery("monthly_batches").drop("recu_le")
        if MONTH not in raw_df.columns:
            if not self._month:
                raise DataError(f"the batch has no {MONTH}: say which month it is for")
            return raw_df.withColumn(MONTH, F.lit(self._month))
        dated_df = with_sql_columns(raw_df, **{MONTH: f"date({MONTH})"})
        return dated_df.filter(F.col(MONTH) == self._month) if self._month else dated_df

    @cached_property
    def prices(self) -> DataFrame:
        """The price per seat of each plan."""
        return enrichment.build_price_lookup(self.table("plan_catalogue"))

    @cached_property
    def plan_attributes(self) -> DataFrame:
        """All typed attributes of each plan."""
        return enrichment.plan_attributes(self.table("plan_catalogue"))

    def deliveries(self, spread: bool = True) -> tuple[DataFrame, DataFrame]:
        """Return the raw export and batch DataFrames, with a ``source`` column identifying each delivery.

        Pass ``spread=False`` to skip repartitioning across cores when the per-row work is cheap.
        """
        export_df = self.export if spread else self.table("account_export")
        batches_df = self.batches if spread else self.table("monthly_batches")
        return with_sql_columns(export_df, source="'export'"), with_sql_columns(
            batches_df, source=f"left(string({MONTH}), 7)"
        ).drop(MONTH)

    def per_delivery(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` concurrently to both DataFrames from ``deliveries`` and union the results."""
        return union_all(map_concurrently(transform, self.deliveries()))

    def latest_batch(self) -> DataFrame:
        """Return the raw rows of the most recent batch."""
        (latest_month,) = self.table("monthly_batches").select(F.max(MONTH)).first()
        return self.batches.filter(F.col(MONTH) == latest_month)

    def accounts(self) -> DataFrame:
        """Return the export's accounts without imputation, with categories normalised to lowercase keys."""
        return cleaning.accounts(self.export)

    def labelled(self) -> DataFrame:
        """Return the export's accounts that have a valid churn label."""
        return filter_labelled(self.accounts())

    def labelled_inputs(self) -> DataFrame:
        """Return the labelled accounts with rule-based imputation applied to their features."""
        return enrichment.impute_by_rules(self.labelled(), self.prices)

    def batch_inputs(self, raw_df: DataFrame | None = None) -> DataFrame:
        """Return the accounts in ``raw_df`` (default: all batches), with features imputed exactly as in training."""
        return enrichment.impute_by_rules(
            cleaning.accounts(self.batches if raw_df is None else raw_df), self.prices
        )

    def models(self) -> dict[str, RiskModel]:
        """Return the deployed models, keyed by alias."""
        if self.registry:
            return {alias: self.risk_model(alias) for alias in self.registry.aliases()}
        return self._served_models

    def risk_model(self, alias: str = CHAMPION) -> RiskModel:
        """Return the deployed model for ``alias``, regardless of model family."""
        if self.registry:
            return load_risk_model(self.registry.folder, alias)
        if alias not in self._served_models:
            raise DataError(f"no model is served as '{alias}'")
        return self._served_models[alias]

    def model(self, alias: str = CHAMPION) -> ServedModel:
        """Return the deployed linear model for ``alias``, for jobs that need exact feature contributions."""
        model = self.risk_model(alias)
        if not isinstance(model, ServedModel):
            raise DataError(
                f"this job gives exact reasons, so it needs a single linear model, which '{alias}' is not"
            )
        return model

    def profile(
        self, alias: str = CHAMPION, path: str | None = None
    ) -> ReferenceProfile | None:
        """Load the reference profile from ``path`` if given, otherwise the one registered with the model, if any."""
        if (
            not path
            and self.registry
            and self.registry.folder.exists(
                name := self.registry.entry(alias)["profile"]
            )
        ):
            path = self.registry.folder.locate(name)
        return ReferenceProfile.load(self.spark, path) if path else None

    def learn_profile(self, alias: str = CHAMPION) -> ReferenceProfile:
        """Build a reference profile from the labelled accounts and their risk scores under the given model."""
        features_df = materialise(
            self.labelled_inputs().select(ID, *enrichment.INPUTS_AND_RECEIVED)
        )
        return ReferenceProfile.learn(features_df, self.risk_model(alias))

    def ensure_profile(self, alias: str) -> None:
        """Build and save a reference profile for a registered model if it does not have one yet."""
        name = self.registry.entry(alias)["profile"]
        if not self.registry.folder.exists(name):
            self.learn_profile(alias).save(self.registry.folder, name)

    @cached_property
    def _served_models(self) -> dict[str, ServedModel]:
        return {
            row["alias_modele"]: ServedModel.from_record(row)
            for row in collect_small(self.table("served_models"))
        }

    def _delivery(self, name: str) -> DataFrame:
        raw_df = self.table(name)
        return tables.repartition_small_scan(
            raw_df, [F.expr(cells.text(ID))] if ID in raw_df.columns else []
        )


def filter_labelled(accounts_df: DataFrame) -> DataFrame:
    """Keep the accounts whose label is 0 or 1, and cast the label to int."""
    return with_sql_columns(accounts_df.filter(IS_LABELLED), **{LABEL: f"int({LABEL})"})
