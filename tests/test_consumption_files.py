"""Check vessel CSV ingestion against Python's csv module. The malformed files are synthetic."""

import csv
import io
import json
import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.builders import day, table, values
from tests.compare import assert_same_rows
from tests.plain_csv import recover_records, split, typed
from wakeledger.queries.definitions import load_sql_definition
from wakeledger.schemas import CONSUMPTION, CONSUMPTION_FIELDS
from wakeledger.sources.csv_files import MAX_EXTRA_COLUMNS, CsvInput
from wakeledger.sources.csv_records import split_files, split_texts
from wakeledger.sources.layouts import DAILY_INPUT_LAYOUTS

REQUIRED_HEADERS = DAILY_INPUT_LAYOUTS["consumption"].required()
HEADER = ",".join(REQUIRED_HEADERS)
RECORD = ",".join(["6.0"] * len(REQUIRED_HEADERS))
EDGE_CASE_FILES = {
    "empty.csv": "",
    "blank lines.csv": "\ufeff\r\n\n",
    "header+only.csv": f"{HEADER}\n",
    "reversed.csv": f"{','.join(reversed(REQUIRED_HEADERS))}\n{','.join(map(str, range(27)))}",
    "marked.csv": f'\ufeff{HEADER},Remarks\r\n\r\n{RECORD},"a,\r\n\r\n""b"" \\"\r\n{RECORD},"N/A"',
    "ragged.csv": f"{HEADER}\n{RECORD},\n{RECORD}\n1,2\n \n{RECORD}\n",
    "lacking.csv": f"{HEADER.replace('IMONo', 'imono')}\n{RECORD}\n",
    "repeating.csv": f"{HEADER},IMONo\n{RECORD},1\n",
    "long.csv": f'{HEADER},Remarks\n{RECORD},"'
    + 'é, ""x""\n' * 20_000
    + f'"\n{RECORD},5" pipe',
}


def is_valid_header(header: list[str]) -> bool:
    return all(header.count(name) == 1 for name in REQUIRED_HEADERS)


def expected_records(files: dict[str, str]) -> list[tuple]:
    rows = []
    for name, text in files.items():
        header, lines = split(text)
        for fields in (
            dict(zip(header, line)) for line in lines if len(line) == len(header)
        ):
            typed_values = (
                typed(fields.get(column), data_type)
                for _, column, data_type in CONSUMPTION_FIELDS
            )
            rows += [(name, *typed_values)] if is_valid_header(header) else []
    return rows


def expected_check(name: str, text: str) -> tuple:
    header, lines = split(text)
    malformed_count = sum(len(line) != len(header) for line in lines)
    status_conditions = {
        "empty": not header,
        "bad_header": not is_valid_header(header),
        "no_records": not lines,
        "bad_records": malformed_count,
        "ok": True,
    }
    status = next(status for status, applies in status_conditions.items() if applies)
    missing_count = len(set(REQUIRED_HEADERS) - set(header))
    extra_count = sum(column not in REQUIRED_HEADERS for column in header)
    return name, status, missing_count, extra_count, len(lines), malformed_count


def make_files_df(spark, files: dict[str, str]):
    rows = ({"file_name": name, "csv_text": text} for name, text in files.items())
    return table(spark, "consumption_files", *rows)


def read_input(spark, files: dict[str, str]) -> CsvInput:
    return CsvInput.read(
        spark, make_files_df(spark, files), DAILY_INPUT_LAYOUTS["consumption"]
    )


@pytest.fixture
def small_blocks(spark):
    """Return a session that splits input files into partitions of a few lines each."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    return session


@pytest.fixture(scope="module")
def files(sample_tables) -> dict[str, str]:
    sample_data = pq.read_table(
        f"{sample_tables}/consumption_files.parquet"
    ).to_pydict()
    return (
        dict(zip(sample_data["file_name"], sample_data["csv_text"])) | EDGE_CASE_FILES
    )


def test_fields_are_mapped_by_header_name(spark, files):
    assert_same_rows(read_input(spark, files).rows(), expected_records(files))


def test_every_file_gets_a_validation_status(spark, files):
    expected = [expected_check(*file) for file in files.items()]
    assert_same_rows(read_input(spark, files).verdicts(), expected)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    remarks=st.lists(st.text('a ,"\r\n\\é🚢'), min_size=20, max_size=40),
    line_end=st.sampled_from(["\n", "\r\n"]),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_remarks_round_trip_through_csv_quoting(spark, remarks, line_end, quoting):
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
    writer.writerow(["Remarks", *REQUIRED_HEADERS])
    writer.writerows([remark] + [""] * len(REQUIRED_HEADERS) for remark in remarks)
    remarks_df = (
        read_input(spark, {"a.csv": buffer.getvalue()}).rows().select("remarks")
    )
    assert_same_rows(remarks_df, [(remark or None,) for remark in remarks])


def test_extra_columns_pass_through_regardless_of_name(spark):
    files = {
        "a.csv": f"{HEADER},No.,IMONO\n{RECORD},x,y",
        "b.csv": f"file_name,{HEADER}\nz,{RECORD}",
    }
    columns = "file_name", "`No.`", "extra_IMONO", "extra_file_name"
    assert values(read_input(spark, files).rows(), *columns) == [
        ("a.csv", "x", "y", None),
        ("b.csv", None, None, "z"),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_file_with_quoted_line_breaks_is_split_across_partitions(
    small_blocks, tmp_path, line_end
):
    rng, buffer = random.Random(1), io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    for length in [*rng.choices(range(12), k=400), 2000, 3]:
        writer.writerow("".join(rng.choices('a,"\n\né', k=length)) for _ in range(2))
        buffer.write(rng.choice(["", "", line_end, f'5" pipe,x{line_end}']))
    path = tmp_path / "big file.csv"
    path.write_bytes(("\ufeff" + buffer.getvalue()).encode())

    assert small_blocks.read.text(str(path)).rdd.getNumPartitions() > 20
    expected = split_texts(make_files_df(small_blocks, {path.name: buffer.getvalue()}))
    assert expected.count() == 1 + len(split(buffer.getvalue())[1])
    assert_same_rows(split_files(small_blocks, str(path)), expected)


@pytest.mark.parametrize("name", ["ALBA", '"ALBA, II"', '"two\nlines"'])
def test_unclosed_quote_skips_one_record_for_file_and_table_sources(
    small_blocks, tmp_path, name
):
    records = [f"{number},{name},Bulk" for number in range(1002)]
    records[1] = '1,ALBA,"Bulk'
    text = "\n".join(["IMONo,VesselName,Division", *records])
    (tmp_path / "a.csv").write_text(text)
    for source in (str(tmp_path), make_files_df(small_blocks, {"a.csv": text})):
        csv_input = CsvInput.read(small_blocks, source, DAILY_INPUT_LAYOUTS["roster"])
        expected = [
            ("a.csv", n, name.strip('"'), "Bulk") for n in range(1002) if n != 1
        ]
        assert_same_rows(csv_input.rows(), expected)
        assert csv_input.skipped().collect() == [
            ("a.csv", 2, records[1], "unclosed_quote")
        ]


def test_splitting_random_quotes_matches_backtracking_parser(small_blocks, tmp_path):
    rng, files = random.Random(2), {}
    for non_quote_weight in (1, 3, 30, 300):
        weights = [1, 1, 1, 1, *[non_quote_weight] * 4]
        tokens = rng.choices(
            ['"', ',"', '",', '""', "ab", ",", "\n", "\r\n"], weights, k=3000
        )
        files[f"{non_quote_weight}.csv"] = "".join(tokens)
        (tmp_path / f"{non_quote_weight}.csv").write_bytes("".join(tokens).encode())
    expected = [
        (name, *indexed_record)
        for name, text in files.items()
        for indexed_record in enumerate(recover_records(text))
    ]
    assert_same_rows(split_texts(make_files_df(small_blocks, files)), expected)
    assert_same_rows(split_files(small_blocks, str(tmp_path)), expected)


def test_record_spanning_many_partitions_is_loaded_intact(small_blocks, tmp_path):
    division = "Bulk" + "\n7,LOOKS LIKE,A RECORD" * 500
    (tmp_path / "a.csv").write_text(
        f'IMONo,VesselName,Division\n1,ALBA,"{division}"\n2,B,C'
    )
    roster_df = CsvInput.read(
        small_blocks, str(tmp_path), DAILY_INPUT_LAYOUTS["roster"]
    ).rows()
    assert values(roster_df, "imono", "division") == [(1, division), (2, "C")]


def test_wide_file_keeps_all_fields_and_does_not_block_other_files(spark):
    numbers = [f"{number:04}" for number in range(MAX_EXTRA_COLUMNS + 200)]
    files = {
        "wide.csv": f"{HEADER},c{',c'.join(numbers)}\n{RECORD},{','.join(numbers)}",
        "a.csv": f"{HEADER},zone\n{RECORD},north",
        "b.csv": f"{HEADER},zone,zone\n{RECORD},south,east",
    }
    rows = {
        row["file_name"]: row
        for row in read_input(spark, files).rows().toArrow().to_pylist()
    }
    overflow_fields = {
        field["header"]: field["text"]
        for field in json.loads(rows["wide.csv"]["other_fields"])
    }
    assert [
        (rows["wide.csv"] | overflow_fields)[f"c{number}"] for number in numbers
    ] == numbers
    assert (rows["a.csv"]["zone"], rows["a.csv"]["other_fields"]) == ("north", None)
    assert json.loads(rows["b.csv"]["other_fields"]) == [
        {"header": "zone", "text": "east"}
    ]
