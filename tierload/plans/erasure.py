"""Erasure of one customer account from the history, raw and refined tables.

The tables are divided by load batch. Batches with the account are written anew
without its rows, all others keep their files, and the audit log with its marks
is not touched, so the next load starts where it would have. The versions that
held the account stay in their folders (`version=N`) until the owner of the
storage deletes them.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierload.operators.documents import Layout, flatten
from tierload.functions.json import is_json_object
from tierload.sources.parts import PART, PartedTable, remove_rows

ACCOUNT_PATH = Layout({"account": "sold_to/lgcy_id"})


def by_batch(root: str, schema: T.StructType) -> PartedTable:
    return PartedTable(root, schema, "ld_jb_nr")


def _is(column: str, account: str) -> Column:
    return F.coalesce(F.upper(F.trim(column)) == account.strip().upper(), F.lit(False))


def account_lines(rows: DataFrame, account: str) -> DataFrame:
    """Order lines with `remove`: whether they were sold to the account, ignoring case and surrounding spaces."""
    return rows.withColumn("remove", _is("sold_to_id", account))


def account_messages(history: DataFrame, account: str) -> DataFrame:
    """History rows with `remove`: whether the payload names the account.

    That is so if its text, broken documents included, holds the account with no
    digit after it. An account written with JSON escapes does not show in the
    text, so documents with a backslash are parsed as well.
    """
    text = F.coalesce(F.col("payload").rlike(f"(?iu){re.escape(account.strip())}(?![0-9])"), F.lit(False))
    escaped = F.when(F.contains("payload", F.lit("\\")) & is_json_object("payload"), F.col("payload"))
    rows = flatten(history.select("*", text.alias("__text"), escaped.alias("__document")), ACCOUNT_PATH, "__document",
                   [*history.columns, "__text"], valid_only=False)
    return rows.select(*history.columns, (F.col("__text") | _is("account", account)).alias("remove"))


def erase_account(spark: SparkSession, account: str, history: PartedTable, lines: dict[str, PartedTable],
                  history_name: str = "msg_history") -> DataFrame:
    """Erase the account from the history and from each named table of order lines.

    Returns table_name, ld_jb_nr, removed_rows and kept_rows of the batches that
    lost rows. History goes first: if a run fails after it, no load brings the
    account back, and the next run finishes the rest.
    """
    removed = {history_name: remove_rows(spark, history, lambda rows: account_messages(rows, account))}
    removed |= {name: remove_rows(spark, table, lambda rows: account_lines(rows, account)) for name, table in lines.items()}
    named = [df.select(F.lit(name).alias("table_name"), F.col(PART).alias("ld_jb_nr"), "removed_rows", "kept_rows") for name, df in removed.items()]
    return reduce(DataFrame.unionByName, named)
