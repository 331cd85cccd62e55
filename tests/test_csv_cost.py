"""CSV ingestion must not shuffle or materialize raw text needlessly. The files are synthetic."""

import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from tests.builders import evaluate, table, values
from tests.compare import assert_same_rows
from tests.test_physical_plans import capture_explain
from wakeledger.functions.durations import parse_loose_duration
from wakeledger.sources import layouts
from wakeledger.sources.csv_files import CsvInput
from wakeledger.sources.csv_records import split_files, split_texts


@pytest.fixture
def stored(monkeypatch) -> list:
    """Capture every DataFrame written as Parquet during the test."""

    def spy_parquet(writer: DataFrameWriter, *args, **kwargs) -> None:
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    written_dfs = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return written_dfs


def test_lines_are_assembled_into_records_without_shuffle(
    spark, tmp_path, stored, capsys
):
    (tmp_path / "notes.csv").write_text('id,note\n1,"two\nlines"\n2,one\n')
    assert split_files(spark, str(tmp_path)).count() == 3
    plans = [capture_explain(df, capsys) for df in stored if "record" in df.columns]
    (plan,) = (plan for plan in plans if "Scan text" in plan)
    assert "hashpartitioning" not in plan and "Sort" not in plan


@pytest.mark.parametrize("batch_lines", [1, 7])
def test_records_do_not_depend_on_arrow_batch_boundaries(spark, tmp_path, batch_lines):
    session = spark.newSession()
    rng = random.Random(batch_lines)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_lines)
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    tokens = ["a", "é", ",", '"', ',"', '",', "\n", "\n", "\r\n"]
    texts = {
        f"{size}.csv": "".join(rng.choices(tokens, k=size))
        for size in (0, 50, 90, 3000)
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    file_rows = ({"file_name": name, "csv_text": text} for name, text in texts.items())
    expected = split_texts(table(session, "consumption_files", *file_rows))
    assert_same_rows(split_files(session, str(tmp_path)), expected)


def test_files_in_single_partition_are_split_by_multiple_tasks(spark):
    template = 'Division,IMONo,VesselName\n"N/A","{}","A, ""B"""'
    file_rows = (
        {"file_name": f"{n}.csv", "csv_text": template.format(n)} for n in range(40)
    )
    files_df = table(spark, "roster_files", *file_rows).coalesce(1)
    csv_input = CsvInput.read(spark, files_df, layouts.DAILY_INPUT_LAYOUTS["roster"])
    record_files = set(csv_input.split.inputFiles()) - set(csv_input.files.inputFiles())
    assert len(record_files) >= min(2, spark.sparkContext.defaultParallelism)
    actual = values(csv_input.rows(), "imono", "vessel_name", "division")
    assert actual == [(n, 'A, "B"', None) for n in range(40)]


def test_single_digit_hour_is_parsed_without_regexp_replace(spark):
    assert "regexp_replace" not in str(parse_loose_duration(col("text")))
    texts = [
        "6:30:00",
        "06:30:00.5",
        "2 days 6:00:01",
        "106:30:00",
        "6:3:00",
        " 6:30:00",
        "",
    ]
    assert evaluate(spark, parse_loose_duration, texts) == [
        23400,
        23400.5,
        194401,
        *[None] * 4,
    ]
