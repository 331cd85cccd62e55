"""CSV records are cast once and their raw text is not stored twice. The file is synthetic."""

from tests.builders import table, values
from wakeledger.schemas import BIGINT, build_schema
from wakeledger.sources.csv_files import CsvInput, CsvLayout


def test_parsed_output_keeps_raw_text_only_for_skipped_records(spark):
    file_row = {"file_name": "piece.csv", "csv_text": "imono,note\n1,a\nx,b\n3"}
    layout = CsvLayout(build_schema(imono=BIGINT), {})
    csv_input = CsvInput.read(
        spark, table(spark, "consumption_files", file_row), layout
    )
    assert values(csv_input.parsed.filter("record IS NOT NULL"), "record") == [("3",)]
    assert values(csv_input.rows(), "imono", "note") == [(None, "b"), (1, "a")]
    assert values(csv_input.unreadable(), "record_no", "column_name", "text") == [
        (2, "imono", "x")
    ]
    assert values(csv_input.records(), "record") == [
        ("1,a",),
        ("3",),
        ("imono,note",),
        ("x,b",),
    ]
