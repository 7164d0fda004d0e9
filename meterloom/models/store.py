"""Model store backed by a Parquet table, partitioned by model kind with one row per saved version.

Writes only append whole files, and the highest ``model_id`` of each kind is the active version. A model is
therefore superseded only once the new version is fully written, and scoring never finds a kind missing.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, datetime
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterloom.models.model import MODEL_KINDS, VoltageModel
from meterloom.schema import TABLE_SCHEMAS
from meterloom.session import create_small_dataframe
from meterloom.sources.files import HadoopFileSystem
from meterloom.sources.tables import table_path

# Models are sent to every task, so a long version history is loaded and applied in batches of this size.
VERSIONS_AT_ONCE = 60

_SCHEMA = TABLE_SCHEMAS["saved_models"]


class MissingModelError(LookupError):
    """Raised when the store has no model of a requested kind."""


class SavedModel(NamedTuple):
    """A model version in the store."""

    model_id: int
    kind: str
    saved_at: datetime
    model: VoltageModel


class ModelStore:
    """Versioned voltage models stored at ``path``. Supports concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self.path = path

    def table(self) -> DataFrame:
        """Return all versions as a DataFrame, which is empty if nothing has been saved yet."""
        if not self._files.exists(self.path):
            return create_small_dataframe(self._spark, [], _SCHEMA)
        return self._spark.read.schema(_SCHEMA).parquet(self.path)

    def newest_versions(
        self, kinds: Sequence[str] = MODEL_KINDS
    ) -> dict[str, SavedModel]:
        """Return the latest version for each of ``kinds``. They may come from different training runs."""
        table = self.table()
        latest_ids = [
            model_id
            for _, model_id in table.groupBy("model_kind").max("model_id").collect()
        ]
        latest_by_kind = {
            version.kind: version for version in self._load(table, latest_ids)
        }
        if missing := [kind for kind in kinds if kind not in latest_by_kind]:
            raise MissingModelError(
                f"No saved model of kind {', '.join(missing)} in {self.path}; train first."
            )
        return {kind: latest_by_kind[kind] for kind in kinds}

    def newest(self, kinds: Sequence[str] = MODEL_KINDS) -> dict[str, VoltageModel]:
        """Return the models from ``newest_versions`` without their version metadata."""
        return {
            kind: version.model for kind, version in self.newest_versions(kinds).items()
        }

    def all_versions(self) -> Iterator[SavedModel]:
        """Yield all versions ordered by save time, loading them in batches."""
        table = self.table()
        ids = [
            model_id
            for _, model_id in sorted(table.select("saved_at", "model_id").collect())
        ]
        for batch_ids in batched(ids, VERSIONS_AT_ONCE):
            yield from self._load(table, batch_ids)

    def save(
        self, models: Mapping[str, VoltageModel], settings: Mapping[str, Mapping]
    ) -> dict[str, VoltageModel]:
        """Save each model as the latest version of its kind, then reload, verify and return the saved models."""
        if not models:
            return {}
        last_id = self.table().agg(F.max("model_id")).first()[0] or 0
        now = datetime.now(UTC).replace(tzinfo=None)
        rows = [
            (model_id, kind, now, json.dumps(settings[kind]), *model.parameters())
            for model_id, (kind, model) in enumerate(models.items(), start=last_id + 1)
        ]
        self._add(create_small_dataframe(self._spark, rows, _SCHEMA))
        reloaded = self.newest(list(models))
        if reloaded != models:
            raise RuntimeError(
                f"The models read back from {self.path} are not the ones just saved."
            )
        return reloaded

    def seed_from(self, source: "ModelStore") -> None:
        """Initialise this store as a copy of ``source``, unless it already exists."""
        if not self._files.exists(self.path):
            self._add(source.table())

    def _add(self, versions: DataFrame) -> None:
        writer = versions.write.mode("append").partitionBy("model_kind")
        if self._files.exists(self.path):
            writer.parquet(self.path)
            return
        # Stage and rename a new store so that all model kinds become visible at once.
        with self._files.staging(self.path) as staging_dir:
            writer.parquet(f"{staging_dir}/store")
            self._files.rename(f"{staging_dir}/store", self.path, replace=False)

    @staticmethod
    def _load(table: DataFrame, ids: Sequence[int]) -> list[SavedModel]:
        fields_by_id = {
            row["model_id"]: (
                row["model_kind"],
                row["saved_at"],
                VoltageModel.from_record(row),
            )
            for row in table.filter(col("model_id").isin(list(ids)))
            .toArrow()
            .to_pylist()
        }
        return [SavedModel(model_id, *fields_by_id[model_id]) for model_id in ids]


def saved_models(spark: SparkSession, data_dir: str) -> ModelStore:
    """Return the model store under ``data_dir``."""
    return ModelStore(spark, table_path(data_dir, "saved_models"))
