"""Maintain and export the serving records table."""

from pyspark.sql import DataFrame

from folioscope.operators import records
from folioscope.sources.keyed_table import KeyedTable
from folioscope.sources.warehouse import Warehouse
from folioscope.sources.workspace import materialize


class ServingRecords:
    """The warehouse's `serving_records` table, synced with the cache's change log on initialization."""

    def __init__(self, warehouse: Warehouse, change_log_df: DataFrame):
        self.warehouse = warehouse
        self.table = KeyedTable(
            warehouse.spark, warehouse.path("serving_records"), records.FIELD_KEYS
        )
        self._catch_up(change_log_df)

    def _catch_up(self, change_log_df: DataFrame) -> None:
        """Upsert or delete the fields whose resolved change differs from the last one applied.

        This includes changes that arrive late or have a lower ID. All other fields keep their published values.
        Applied changes are recorded last, so an interrupted sync is retried on the next run.
        """
        applied = KeyedTable(
            self.warehouse.spark,
            self.warehouse.path("serving_log_outcomes"),
            records.FIELD_KEYS,
        )
        resolved_df = records.resolve_field_changes(change_log_df)
        self.table.declare(resolved_df.drop("change_id").schema)
        applied.declare(resolved_df.drop("field_value").schema)
        pending_df = materialize(
            resolved_df.join(
                applied.read(), [*records.FIELD_KEYS, "change_id"], "left_anti"
            )
        )
        if not pending_df.isEmpty():
            self.table.upsert(
                pending_df.drop("change_id"), deleted="field_value is null"
            )
            applied.upsert(pending_df.drop("field_value"))

    def merge(self, patch_df: DataFrame, mode: records.MergeMode) -> DataFrame:
        """Apply a patch, upserting only the fields it sets. Return all fields, each with its `action`."""
        merged_df = materialize(
            records.merge_profiles(self.table.read(), patch_df, mode)
        )
        self.table.upsert(merged_df.filter("action != 'kept'").drop("action"))
        return merged_df

    def export_json(self) -> str:
        """Export each record's key and fields as JSON Lines and return the output directory."""
        output_dir = self.warehouse.path("serving_records_json")
        records.to_documents(self.table.read()).write.mode("overwrite").json(output_dir)
        return output_dir
