"""Intermediate tables in the folder that every executor shares."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.session import shared_dir


def new_folder(spark, name: str) -> str:
    """A path below the shared folder that no other run uses."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and return a reader of it.

    This cuts the lineage: a later stage that loses an executor rereads these
    files and repeats nothing before them, and joins know the table's size.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that working columns beside it can't clash with theirs."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row")
