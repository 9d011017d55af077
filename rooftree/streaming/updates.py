"""Streaming jobs for listing updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rooftree.errors import ConfigError
from rooftree.models.price_model import PriceModel
from rooftree.operators.merge import upsert_newest_batch
from rooftree.schema import LISTING_COLUMNS
from rooftree.sources.filesystem import read_record, write_record
from rooftree.sources.versions import AppendOnlyTable
from rooftree.streaming.base import MergedTable, StreamJob


class HistoryUpsertJob(StreamJob):
    """Upserts streaming updates into the history table.

    Each house keeps the distinct rows with its highest ``batch_no``, so late rows from an older batch never
    overwrite newer ones. ``history`` is copied into the table on the first run and ignored on later runs.
    """

    def __init__(self, spark: SparkSession, root: str, history: DataFrame) -> None:
        super().__init__(spark, root)
        self._table = MergedTable(spark, f"{self.root}/history", upsert_newest_batch)
        self._table.initialise(
            history.select(*LISTING_COLUMNS)
            .distinct()
            .withColumn("batch_no", lit(None).cast("int"))
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*LISTING_COLUMNS, "batch_no")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.apply(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._table.read()


class ModelScoringJob(StreamJob):
    """Scores incoming rows with a saved model and appends them to a table with their ``prediction``.

    The job records the model's UID on the first run and raises ``ConfigError`` if resumed with a different model.
    """

    def __init__(self, spark: SparkSession, root: str, model_path: str) -> None:
        super().__init__(spark, root)
        self._model = PriceModel.load(model_path)
        self._scored = AppendOnlyTable(spark, f"{self.root}/scored")
        metadata = {"model": self._model.pipeline.uid}
        metadata_path = f"{self.root}/model.json"
        saved_metadata = read_record(spark, metadata_path)
        if saved_metadata is None:
            write_record(spark, metadata_path, metadata)
        elif saved_metadata != metadata:
            raise ConfigError(
                f"{self.root} was begun with another model than {model_path}"
            )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self._model.score(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._scored.publish(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._scored.read_all()
