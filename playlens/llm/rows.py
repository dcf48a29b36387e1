"""Helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Join key for attaching results to the input. The variant distinguishes rows with the same id but different text.
DOCUMENT_KEY = ["doc_id", "variant"]


def pack(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the columns of ``df`` in a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in columns.items()],
    )


def unpack_rows(packed: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``columns``, replacing any existing columns of the same name."""
    row_columns = [
        (
            columns.pop(name.lower()).alias(name.lower())
            if name.lower() in columns
            else F.col("row")[name].alias(name)
        )
        for name in packed.schema["row"].dataType.names
    ]
    return packed.select(
        *row_columns, *[value.alias(name) for name, value in columns.items()]
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents as ``(row, doc_id, variant, text)``, where ``text`` is never null."""
    text = text_or_empty("text")
    return pack(
        docs, doc_id=F.col("doc_id").cast("bigint"), variant=F.hash(text), text=text
    )


def select_documents_with_id(packed: DataFrame) -> DataFrame:
    """Return ``(doc_id, variant, text)`` for packed documents with a non-null id."""
    return packed.filter(F.col("doc_id").isNotNull()).select(*DOCUMENT_KEY, "text")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))
