"""Helpers for steps that need a table of their own or a column name of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mentionlens.session import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder in the shared scratch space, and read back.

    A lost executor then costs no rework of earlier steps.
    """
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores before it if ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
