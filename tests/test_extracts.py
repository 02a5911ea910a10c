import math
import re
from decimal import Decimal

import pyarrow as pa
import pytest

from riskframe.plans import loading
from riskframe.sources.csv_sets import CsvSets
from tests.helpers import assert_same_rows, make_df, read, setting, run_reference_sql

# Synthetic field values that a lenient parser handles incorrectly.
FIELDS = [
    *(
        "",
        "NA",
        "NaN",
        "na",
        "nan",
        "NANA",
        "1NA",
        '""',
        '"NA"',
        '"',
        '" 1"',
        '""1""',
        ' "1" \r',
        "1 1",
        "\t1",
        "1\n",
    ),
    *(
        "0",
        "1",
        "-0",
        "+1",
        "001",
        "1.0",
        "1.",
        ".5",
        "0.5",
        "10e-1",
        "1e0",
        "1E+05",
        "1e",
        "0e999999999999",
    ),
    *("1d", "1f", "0x1", "1_000", "--1"),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "123456789012345678.0",
    ),
    *(
        "1.00000000000000000001",
        "1e-400",
        "1e400",
        "-1e400",
        "Infinity",
        "\u0661",
        "\ufeff1",
        "1" + "0" * 60 + "e-60",
    ),
]
INTEGER_BITS = {"int": 31, "bigint": 63}


def reference_parse_field(field, data_type):
    """Parse a CSV field as ``data_type``, raising ``ValueError`` if it is invalid."""
    text = field.strip(" \r")
    text = text[1:-1] if len(text) > 1 and text[0] == text[-1] == '"' else text
    if text in ("", "NA", "NaN"):
        return None
    if not re.fullmatch(
        r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text
    ) or math.isinf(float(text)):
        raise ValueError
    if data_type == "double":
        return float(text)
    number = Decimal(text)
    if (
        number != number.to_integral_value()
        or not -(2 ** INTEGER_BITS[data_type]) <= number < 2 ** INTEGER_BITS[data_type]
    ):
        raise ValueError
    return int(number) if number else 0


def make_lines_df(spark, lines):
    line_ids = range(len(lines))
    return make_df(
        spark,
        line_id=line_ids,
        file_name=["f"] * len(lines),
        line_no=pa.array([2] * len(lines), pa.int32()),
        line=lines,
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "extracts").mkdir()
    for name, n_lines in (("a.csv", 300), ("b.csv", 3)):
        lines = ["header", *(f"{n}" + ",1" * 24 for n in range(2, n_lines)), "broken"]
        (tmp_path / "extracts" / name).write_text("\r\n".join(lines))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        accounts_df = loading.ingest_account_csv(
            spark, "nowhere", str(tmp_path / "out"), str(tmp_path / "extracts")
        )
    assert accounts_df.count() == 299
    assert sorted(read(tmp_path / "out/quarantine").line_no) == [3, 300]


def test_export_is_stratified_and_idempotent(spark, odd_dir, tmp_path):
    first_export = loading.export_train_test_files(
        spark, odd_dir, str(tmp_path)
    ).toArrow()
    assert_same_rows(
        loading.export_train_test_files(spark, odd_dir, str(tmp_path)).toArrow(),
        first_export,
    )

    accepted = run_reference_sql("ingest_account_csv", odd_dir)
    labelled = accepted.filter(accepted["target"].is_valid())
    assert_same_rows(
        first_export.drop_columns("split"), labelled.drop_columns("line_id")
    )
    exported_pdf = first_export.to_pandas()
    test_pdf = exported_pdf[exported_pdf.split == "test"]
    assert len(test_pdf) == math.ceil(len(exported_pdf) / 5)
    assert abs(test_pdf.target.sum() - len(test_pdf) * exported_pdf.target.mean()) < 1
    assert len(read(tmp_path / "unlabelled")) == accepted["target"].null_count
    assert read(tmp_path / "reports/duplicates").n_duplicate_rows[0] > 0


def test_csv_sets_preserve_precision_and_report_missing_splits(spark, tmp_path):
    ids = [2**63 - 1 - n for n in range(5)]
    amounts = [0.1 + 0.2, math.inf, -math.inf, None, 5e-324]
    df = make_df(
        spark, id=ids, split=["train"] * 4 + ["val"], amount=amounts, target=[0] * 5
    )
    csv_sets = CsvSets(spark, str(tmp_path), "v1")
    csv_sets.write(df)
    assert csv_sets.read().orderBy("id").collect() == df.orderBy("id").collect()
    assert csv_sets.read_set("test").columns == ["id", "amount", "target"]
    with pytest.raises(FileNotFoundError, match="train set is missing"):
        CsvSets(spark, str(tmp_path), "v2").read()
    with pytest.raises(ValueError, match="Unknown set"):
        csv_sets.read_set("holdout")
