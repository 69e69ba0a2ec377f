"""The daily export: reading the CSV as text, header normalisation, null tokens, type inference.

Bronze keeps every field as text so postal codes keep their leading zeros;
:func:`infer_types` reproduces the type guess of a loader that infers
column types from the text, for callers that want the old behaviour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Field values that a spreadsheet-style CSV reader turns into missing values;
# a field equal to one of these exactly (case and spaces count) becomes null.
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>",
    "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

EXPORT_ENCODING = "ISO-8859-1"

INTEGER_TEXT = r"^[+-]?[0-9]+$"
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def normalize_header(name: str) -> str:
    """Lower-case a header and turn each space and hyphen into an underscore."""
    return name.lower().replace(" ", "_").replace("-", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_header`; two headers with one name are an error."""
    names = [normalize_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"headers {seen[name]!r} and {original!r} both normalise to {name!r}")
        seen[name] = original
    return df.toDF(*names)


def nulls_from_tokens(df: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Replace every string field exactly equal to a null token with null."""
    tokens = NULL_TOKENS if tokens is None else tokens
    return df.select(
        *[
            F.when(~F.col(f.name).isin(tokens), F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_export_csv(spark: SparkSession, path: str, encoding: str = EXPORT_ENCODING, multi_line: bool = False) -> DataFrame:
    """Read an export CSV with a header, every field as text, padding kept.

    Doubled quotes inside a quoted field are an escaped quote.  Set
    ``multi_line`` for files with line breaks inside quoted fields; it stops
    Spark from splitting one file across tasks.
    """
    return (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def text_export(df: DataFrame) -> DataFrame:
    """An export frame as bronze holds it: normalised headers, text fields, null tokens as nulls."""
    renamed = normalize_columns(df)
    as_text = renamed.select(*[F.col(c).cast("string").alias(c) for c in renamed.columns])
    return nulls_from_tokens(as_text)


def infer_types(bronze: DataFrame) -> DataFrame:
    """Guess each column's type from its text: ``bigint``, ``double`` or ``string``.

    ``bigint`` needs no null and every value integer text; ``double`` needs
    every non-null value numeric text (so an integer column with a null, or an
    all-null column, is ``double``); anything else is ``string``.  One aggregate
    row covers all columns and is turned into a row per column at the end.
    """
    guesses = []
    for position, name in enumerate(bronze.columns, start=1):
        value = F.col(name).cast("string")
        whole = F.coalesce(F.bool_and(value.isNotNull() & value.rlike(INTEGER_TEXT)), F.lit(True))
        numeric = F.coalesce(F.bool_and(value.rlike(NUMERIC_TEXT)), F.lit(True))
        guess = F.when(whole, "bigint").when(numeric, "double").otherwise("string")
        guesses.append(F.struct(F.lit(name).alias("column_name"), F.lit(position).cast("long").alias("position"), guess.alias("inferred_type")))
    return bronze.agg(F.array(*guesses).alias("guesses")).select(F.inline("guesses"))


def apply_inferred_types(bronze: DataFrame, types: DataFrame) -> DataFrame:
    """Cast bronze columns to the inferred types (collects one small row per column)."""
    mapping = {r["column_name"]: r["inferred_type"] for r in types.collect()}
    return bronze.select(*[F.col(c).cast(mapping.get(c, "string")).alias(c) for c in bronze.columns])


def _sql_tokens(tokens: list[str]) -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in tokens)


def null_tokens_sql(table: str, columns: list[str], tokens: list[str] | None = None) -> str:
    """DuckDB statement returning ``table`` with null tokens turned into nulls."""
    listed = _sql_tokens(NULL_TOKENS if tokens is None else tokens)
    return "SELECT " + ", ".join(f"CASE WHEN {c} IN ({listed}) THEN NULL ELSE {c} END AS {c}" for c in columns) + f" FROM {table}"


def infer_types_sql(table: str, columns: list[str]) -> str:
    """DuckDB statement guessing each column's type of ``table`` (already null-token cleaned)."""
    parts = [
        f"SELECT '{c}' AS column_name, CAST({i} AS BIGINT) AS position, "
        f"CASE WHEN count_if({c} IS NULL) = 0 AND count_if(NOT regexp_full_match({c}, '{INTEGER_TEXT[1:-1]}')) = 0 THEN 'bigint' "
        f"WHEN count_if({c} IS NOT NULL AND NOT regexp_full_match({c}, '{NUMERIC_TEXT[1:-1]}')) = 0 THEN 'double' ELSE 'string' END AS inferred_type "
        f"FROM {table}"
        for i, c in enumerate(columns, start=1)
    ]
    return "\nUNION ALL\n".join(parts)
