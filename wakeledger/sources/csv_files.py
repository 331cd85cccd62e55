"""CSV reader that resolves columns by header name, so column order may vary between files."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    concat,
    count,
    desc,
    explode,
    expr,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from wakeledger.columns import resolve_extra_names, headed
from wakeledger.functions.numbers import parse_double, parse_integer
from wakeledger.functions.text import missing_to_null
from wakeledger.functions.times import DATE_TEXT, EXPORTED_TIME_TEXT, UTC_TEXT
from wakeledger.functions.values import array_literal
from wakeledger.operators.skew import lookup_join
from wakeledger.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INSTANT,
    INT,
    LOCAL_TIME,
    check_schema,
)
from wakeledger.sources.csv_records import (
    QUOTED_FIELD,
    has_unclosed_quote,
    split_files,
    split_texts,
)
from wakeledger.sources.scratch import materialize, materialize_text
from wakeledger.sources.tables import BULK_OPTIONS

# Options for writing CSV, and for reading back files with a known schema.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    # Spark cannot split a multiline CSV file across tasks, and spreadsheets stop at about 1M rows.
    "maxRecordsPerFile": "1000000",
}

# The query plan grows with the column count, so only this many undeclared headers (the most common
# across files) get a column. The rest go into one overflow column, as JSON header/text pairs.
MAX_EXTRA_COLUMNS = 1000
OTHER_FIELDS = "other_fields"

_FIELD = rf"((?:{QUOTED_FIELD})?+[^,]*+),"
_RECORD_COLUMNS = ("file_name", "record_no", "record", "reason")
_PARSERS = {
    BIGINT: parse_integer,
    INT: lambda text: parse_integer(text).try_cast(INT),
    DOUBLE: parse_double,
    DATE: DATE_TEXT.parse,
    INSTANT: UTC_TEXT.parse,
    LOCAL_TIME: EXPORTED_TIME_TEXT.parse,
}


@dataclass(frozen=True)
class CsvLayout:
    """The expected schema and headers of one type of CSV file.

    A column that is not in ``headers`` uses its name as the header, and ``optional`` columns may be
    absent. ``parsers`` override the default parser for a column's type.
    """

    schema: StructType
    headers: Mapping[str, str]
    optional: Collection[str] = ()
    parsers: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)

    def header(self, name: str) -> str:
        """Return the CSV header of a declared column."""
        return self.headers.get(name, name)

    def required(self) -> list[str]:
        """Return the headers that must appear exactly once in each file."""
        return [
            self.header(name) for name in self.schema.names if name not in self.optional
        ]

    def typed(self) -> dict[str, Callable[[Column], Column]]:
        """Return the parser of each column that needs one. Invalid values parse to null."""
        defaults = {
            c.name: _PARSERS[c.dataType] for c in self.schema if c.dataType in _PARSERS
        }
        return defaults | dict(self.parsers)


@dataclass(frozen=True)
class CsvInput:
    """The CSV files of one input, split and parsed once and materialized to shared storage.

    A file with a missing or duplicate required header is skipped, as is a record with an unclosed
    quote or a field count that differs from the header's. Records are never truncated, regardless
    of length. Missing-value tokens become null, and whitespace is not trimmed.
    """

    layout: CsvLayout
    files: DataFrame
    split: DataFrame
    parsed: DataFrame
    names: list[str]
    headers: Mapping[str, str]

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        source: str | DataFrame,
        layout: CsvLayout,
        reused: bool = True,
    ) -> CsvInput:
        """Read a file, a folder of files, or a DataFrame of ``file_name`` and ``csv_text``.

        If ``reused`` is false, only the raw records are materialized, and they are parsed lazily.
        """
        if isinstance(source, str):
            records_df = split_files(spark, source)
        else:
            texts_df = _repartition_across_cores(
                check_schema(source, "consumption_files")
            )
            records_df = materialize_text(split_texts(texts_df))
        files_df = materialize(_parse_headers(records_df, layout))
        extra_headers, has_overflow = _find_extra_headers(files_df, layout)
        headers = dict(
            zip(resolve_extra_names(extra_headers, layout.schema.names), extra_headers)
        )
        declared_headers = list(map(layout.header, layout.schema.names))
        split_df = _map_fields_to_columns(
            records_df, files_df, declared_headers, extra_headers, has_overflow
        )
        parsed_df = _cast_fields(split_df, layout)
        if reused:
            parsed_df = materialize(parsed_df, **BULK_OPTIONS)
        names = [
            *layout.schema.names,
            *headers,
            *([OTHER_FIELDS] if has_overflow else []),
        ]
        return cls(layout, files_df, split_df, parsed_df, names, headers)

    def rows(self) -> DataFrame:
        """Return the loaded records: ``file_name``, declared columns, then extras as strings."""
        values = {name: self._value(i) for i, name in enumerate(self.names)}
        columns = (
            headed(col, name, self.headers.get(name, name))
            for name, col in values.items()
        )
        return self._loaded().select("file_name", *columns)

    def records(self) -> DataFrame:
        """Return all raw records, including headers, with a ``reason`` for any that were skipped."""
        return self.split.select(*_RECORD_COLUMNS)

    def skipped(self) -> DataFrame:
        """Return the skipped `records`. A skipped file is listed in full, including its header."""
        return self.parsed.filter("reason IS NOT NULL").select(*_RECORD_COLUMNS)

    def unreadable(self, **parsers: Callable[[Column], Column]) -> DataFrame:
        """Return values that fail to parse in `rows`, or with the ``parsers`` for string columns."""
        invalid_values = {
            name: F.col(f"lost_{self.names.index(name)}")
            for name in self.layout.typed()
        }
        for name, parse in parsers.items():
            text = self._value(self.names.index(name))
            invalid_values[name] = when(parse(text).isNull(), text)
        invalid_cols = (text.alias(name) for name, text in invalid_values.items())
        return (
            self._loaded()
            .select("file_name", "record_no", *invalid_cols)
            .unpivot(["file_name", "record_no"], None, "column_name", "text")
            .filter("text IS NOT NULL")
        )

    def verdicts(self) -> DataFrame:
        """Return each file's validation status, missing and extra column counts and record counts."""
        required = array_literal(self.layout.required(), "string")
        extra_headers = F.filter("header", lambda name: ~array_contains(required, name))
        counts_df = self.parsed.groupBy("file_name").agg(
            expr("count_if(record_no > 0) AS records"),
            expr("count_if(record_no > 0 AND NOT fits) AS malformed_records"),
        )
        verdict_sql = """coalesce(fault, CASE
            WHEN records = 0 THEN 'no_records'
            WHEN malformed_records > 0 THEN 'bad_records'
            ELSE 'ok'
        END) AS verdict"""
        return self.files.join(counts_df, "file_name").select(
            "file_name",
            expr(verdict_sql),
            size(array_except(required, "header")).alias("missing_columns"),
            size(extra_headers).alias("extra_columns"),
            "records",
            "malformed_records",
        )

    def _loaded(self) -> DataFrame:
        return self.parsed.filter("record_no > 0 AND reason IS NULL")

    def _value(self, place: int) -> Column:
        num_declared = len(self.layout.schema)
        return (
            F.col(f"value_{place}")
            if place < num_declared
            else F.col("further")[place - num_declared]
        )


def _repartition_across_cores(files_df: DataFrame) -> DataFrame:
    """Repartition by file name if there are fewer non-empty partitions than cores.

    With one row per file, even a large input may arrive in a single partition.
    """
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = files_df.select(spark_partition_id()).distinct().count()
    return (
        files_df
        if num_partitions >= num_cores
        else files_df.repartition(num_cores, "file_name")
    )


def _fields(record: Column) -> Column:
    """Split a record into its raw fields, preserving quotes."""
    regex_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD), 1)
    return when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def _strip_quotes(text: Column) -> Column:
    unquoted = replace(substring(text, 2, length(text) - 2), lit('""'), lit('"'))
    return when(text.startswith('"') & text.endswith('"'), unquoted).otherwise(text)


def _field_text_at(place: Column) -> Column:
    """Return the unquoted value at index ``place`` of ``fields``, or null for a missing value."""
    text = get("fields", place)
    return when(text.startswith('"'), missing_to_null(_strip_quotes(text))).otherwise(
        missing_to_null(text)
    )


def _parse_headers(records_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return each file's ``header``, duplicate flag (``repeats``) and error (``fault``), if any."""
    required = array_literal(layout.required(), "string")
    required_found = F.filter("header", lambda name: array_contains(required, name))
    is_valid = sort_array(required_found) == sort_array(required)
    header = transform(_fields(F.col("record")), _strip_quotes)
    return (
        records_df.filter("record_no = 0")
        .select("file_name", coalesce(header, array()).alias("header"))
        .withColumn(
            "fault", when(size("header") == 0, "empty").when(~is_valid, "bad_header")
        )
        .withColumn("repeats", size(array_distinct("header")) < size("header"))
    )


def _find_extra_headers(
    files_df: DataFrame, layout: CsvLayout
) -> tuple[list[str], bool]:
    """Return the undeclared headers that get a column, and whether an overflow column is needed."""
    declared_headers = set(map(layout.header, layout.schema.names))
    header_stats = (
        files_df.filter("fault IS NULL")
        .select(explode(array_distinct("header")).alias("name"), "repeats")
        .groupBy("name")
        .agg(count("*").alias("files"), F.max("repeats").alias("repeats"))
        .orderBy(desc("files"), "name")
        .take(len(declared_headers) + MAX_EXTRA_COLUMNS + 1)
    )
    extra_headers = [
        row.name for row in header_stats if row.name not in declared_headers
    ]
    has_overflow = len(extra_headers) > MAX_EXTRA_COLUMNS or any(
        row.repeats for row in header_stats
    )
    return sorted(extra_headers[:MAX_EXTRA_COLUMNS]), has_overflow


def _map_fields_to_columns(
    records_df: DataFrame,
    files_df: DataFrame,
    declared_headers: list[str],
    extra_headers: list[str],
    has_overflow: bool,
) -> DataFrame:
    """Add a ``text_<index>`` column per declared header, and a ``further`` array of extra fields.

    Declared fields get separate columns because Spark generates code for column expressions, but
    interprets higher-order array functions element by element.
    """
    all_headers = array_literal([*declared_headers, *extra_headers], "string")
    indices = transform(
        all_headers, lambda name: array_position("header", name).cast("int") - 1
    )
    mapping_df = files_df.withColumns({"places": indices, "width": size("header")})
    declared_cols = (
        _field_text_at(get("places", i)).alias(f"text_{i}")
        for i in range(len(declared_headers))
    )
    extra_values = transform(
        F.slice("places", len(declared_headers) + 1, len(extra_headers)), _field_text_at
    )
    if has_overflow:
        unmapped_indices = array_except(
            transform("header", lambda _, place: place), "places"
        )
        mapping_df = mapping_df.withColumn(
            "unbound", transform(unmapped_indices, _header_at)
        )
        extra_values = array_append(extra_values, _other_fields_json())
    record_error = when(has_unclosed_quote(F.col("record")), "unclosed_quote").when(
        size("fields") != F.col("width"), "wrong_field_count"
    )
    return (
        lookup_join(records_df, mapping_df.drop("header"), ["file_name"], "inner")
        .withColumn("fields", _fields(F.col("record")))
        .withColumn("own_fault", when(F.col("record_no") > 0, record_error))
        .select(
            *records_df.columns,
            F.col("own_fault").isNull().alias("fits"),
            coalesce("fault", "own_fault").alias("reason"),
            *declared_cols,
            extra_values.alias("further"),
        )
    )


def _cast_fields(split_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each declared column into ``value_<index>``, leaving ``further`` fields as strings.

    Raw text is retained only for diagnostics: in ``lost_<index>`` if a value fails to parse, and in
    ``record`` if the record is skipped.
    """
    parsers = layout.typed()
    value_cols = {}
    invalid_cols = {}
    raw_names = [f"text_{i}" for i in range(len(layout.schema))]
    for i, name in enumerate(layout.schema.names):
        text = F.col(raw_names[i])
        value_name = f"value_{i}"
        value_cols[value_name] = parsers[name](text) if name in parsers else text
        if name in parsers:
            invalid_cols[f"lost_{i}"] = when(F.col(value_name).isNull(), text)
    skipped_cols = {"record": when(F.col("reason").isNotNull(), F.col("record"))}
    return (
        split_df.withColumns(value_cols)
        .withColumns(invalid_cols | skipped_cols)
        .drop(*raw_names)
    )


def _header_at(place: Column) -> Column:
    return struct(get("header", place).alias("header"), place.alias("place"))


def _other_fields_json() -> Column:
    def build_entry(unmapped_field: Column) -> Column:
        text = missing_to_null(get("fields", unmapped_field["place"]))
        return struct(unmapped_field["header"].alias("header"), text.alias("text"))

    return when(size("unbound") > 0, to_json(transform("unbound", build_entry)))
