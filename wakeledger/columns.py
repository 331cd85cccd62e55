"""Helpers for extra columns: input columns that are not in the declared schema.

Source headers are free text and may differ only by case, while Spark column names are
case-insensitive. A conflicting column is therefore renamed to ``extra_<header>``, with its original
header stored in the column metadata. Stored tables match columns by that header, and exports use it.
"""

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from wakeledger.schemas import SchemaError, quote_column_names

# Columns that the jobs add to their inputs. Temporary columns are prefixed with an underscore.
_RESERVED_COLUMNS = frozenset(
    """archive_date bad_columns batch_date event_date export_run file_name is_apart machine_count
    other_fields report_status reported_name source_file span_time3 stated_hours stated_total
    stored_run version""".split()
)


def header_of(field: StructField) -> str:
    """Return the column's original source header."""
    return field.metadata.get("header", field.name)


def headed(column: Column, name: str, header: str) -> Column:
    """Alias the column as ``name``, storing ``header`` in its metadata if the two differ."""
    return column.alias(name, metadata={} if name == header else {"header": header})


def resolve_extra_names(
    headers: Sequence[str], declared_columns: Collection[str]
) -> list[str]:
    """Return unique names for extra columns, avoiding declared and reserved column names."""
    used_names = {"", *_RESERVED_COLUMNS, *map(str.lower, declared_columns)}
    used_names.update(header.lower() for header in headers if header.startswith("_"))
    return [_reserve_unique_name(header, used_names) for header in headers]


def rename_conflicting_columns(
    df: DataFrame, declared_columns: Collection[str]
) -> DataFrame:
    """Rename the columns that are not in ``declared_columns`` using `resolve_extra_names`."""
    extra_headers = [
        header_of(field) for field in df.schema if field.name not in declared_columns
    ]
    extra_names = iter(resolve_extra_names(extra_headers, declared_columns))
    return _rename_columns(
        df,
        [
            name if name in declared_columns else next(extra_names)
            for name in df.columns
        ],
    )


def align_to_schema(df: DataFrame, schema: StructType) -> tuple[DataFrame, StructType]:
    """Return ``df`` with column names matching ``schema``, and ``schema`` with new columns appended.

    Columns are matched by header. Raises `SchemaError` if an existing column's type has changed.
    """
    fields_by_header = defaultdict(list)
    for field in sorted(schema, key=_is_renamed):
        fields_by_header[header_of(field)].append(field)
    used_names = set(map(str.lower, schema.names))
    names = list(df.columns)
    # An extra column may have the same header as a declared one, so match declared columns first.
    for index, field in sorted(
        enumerate(df.schema), key=lambda pair: _is_renamed(pair[1])
    ):
        if not fields_by_header[header_of(field)]:
            names[index] = _reserve_unique_name(field.name, used_names)
        elif (
            match := fields_by_header[header_of(field)].pop(0)
        ).dataType == field.dataType:
            names[index] = match.name
        else:
            raise SchemaError(f"the type of {header_of(field)} has changed")
    df, existing_names = _rename_columns(df, names), set(schema.names)
    new_fields = (
        field for field in df.schema.toNullable() if field.name not in existing_names
    )
    return df, StructType([*schema, *new_fields])


def union_by_header(above: DataFrame, below: DataFrame) -> DataFrame:
    """Union two DataFrames by source header, filling missing columns with nulls."""
    below, schema = align_to_schema(below, above.schema)
    union_df = above.unionByName(below, allowMissingColumns=True)
    return union_df.select(restore_headers(schema))


def restore_headers(fields: Collection[StructField]) -> list[Column]:
    """Return columns for ``fields``, restoring header metadata that unions or expressions can drop."""
    columns = map(col, quote_column_names(field.name for field in fields))
    return [
        headed(column, field.name, header_of(field))
        for column, field in zip(columns, fields)
    ]


def _is_renamed(field: StructField) -> bool:
    return header_of(field) != field.name


def _reserve_unique_name(name: str, used_names: set[str]) -> str:
    while name.lower() in used_names:
        name = f"extra_{name}"
    used_names.add(name.lower())
    return name


def _rename_columns(df: DataFrame, names: list[str]) -> DataFrame:
    if names == df.columns:
        return df
    headers = map(header_of, df.schema)
    return df.toDF(*names).select(
        *map(headed, map(col, quote_column_names(names)), names, headers)
    )
