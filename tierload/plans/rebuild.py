"""Rebuild of an object's raw, error and refined tables from its whole history, as after a changed rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierload.context import NEVER_LOADED, RunContext
from tierload.plans.loads import HopOutcome, LoadTables, error_schema, history_to_raw, raw_schema, raw_to_refined, refined_schema
from tierload.sources.catalog import CatalogTable


def rebuild_layers(spark: SparkSession, tables: LoadTables, ctx: RunContext, history: DataFrame | None = None) -> list[HopOutcome]:
    """Empty the three tables and load them anew from every history row, whatever the audit marks say.

    Each hop appends its audit row, so the marks stand at the end of the history
    and a load right after finds nothing new. A catalog table that lacks a column
    of its layer is an error, raised before any table is emptied.
    """
    # Payloads of rejected documents and the promoting batch are kept where the tables have columns for them.
    needed = {tables.raw: raw_schema(tables.obj).fieldNames(), tables.error: error_schema(tables.obj).fieldNames()[:-1],
              tables.refined: refined_schema(tables.obj).fieldNames()[:-1]}
    lacking = {t.name: t.lacks(c) for t, c in needed.items() if isinstance(t, CatalogTable) and t.lacks(c)}
    if lacking:
        raise ValueError(f"columns missing in the tables to rebuild: {lacking}")
    for table in needed:
        table.truncate(spark)
    return [history_to_raw(spark, tables, ctx, history, mark=NEVER_LOADED), raw_to_refined(spark, tables, ctx, mark=NEVER_LOADED)]
