"""Headed delimited text files for handing tables between stages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Quotes are doubled inside quoted values, and whitespace is kept as stored (Spark trims it by default).
_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Cannot occur as a written value, since backslashes are doubled; so only an empty unquoted value reads as NULL.
_NULL = r"\N"


def _on_one_line(text: str) -> Column:
    r"""The text with its line breaks written as ``\n`` and ``\r``, and its backslashes doubled."""
    out = F.replace(F.col(text), F.lit("\\"), F.lit("\\\\"))
    for char, name in (("\n", "\\n"), ("\r", "\\r")):
        out = F.replace(out, F.lit(char), F.lit(name))
    return out.alias(text)


def _as_it_was(text: str) -> Column:
    """Undoes :func:`_on_one_line`: between doubled backslashes, a single one marks a line break."""
    def breaks(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    return F.array_join(F.transform(F.split(text, r"\\\\", -1), breaks), "\\").alias(text)


def _texts(schema: T.StructType, change) -> list[Column]:
    return [change(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields]


def write_headed(df: DataFrame, path: str, order: list[str] | None = None) -> None:
    """Overwrites ``path`` with headed CSV of two or more columns; an empty table still gets its header.

    :func:`read_headed` gives back any text as it was. Each row stays on one line, so large files can be split. With
    ``order``, the rows are sorted by these columns, NULLs first, when the files are read by name: every task sorts one
    range of them. Name enough columns to tell the rows of the most common value apart, or they share a task.
    """
    rows = df.orderBy(*order) if order else df
    rows.select(*_texts(df.schema, _on_one_line)).write.mode("overwrite").options(**_FORMAT).csv(path)


def read_headed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads headed CSV with a declared schema; CRLF or LF line ends, and a header-only file, are accepted."""
    rows = spark.read.schema(schema).options(**_FORMAT, mode="FAILFAST", nullValue=_NULL).csv(path)
    return rows.select(*_texts(schema, _as_it_was))
