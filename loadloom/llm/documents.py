"""Column expressions for document DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_count,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 replaced by U+FFFD, for character-level processing."""
    return make_valid_utf8(text_or_empty(column))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` assigns a document to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def with_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace the ``text`` column, preserving nulls. If present, ``n_chars`` is recomputed for changed rows."""
    new_text = when(col("text").isNotNull(), new_text)
    updates = {"text": new_text}
    if "n_chars" in docs.columns:
        length = F.length(new_text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(new_text != col("text"), length).otherwise(
            col("n_chars")
        )
    return docs.withColumns(updates)
