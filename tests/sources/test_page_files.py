import json
from datetime import date
from decimal import Decimal

import pytest

from cadinho.operators.inference import cast_columns, infer_types
from cadinho.session import create_small_dataframe
from cadinho.sources.page_files import read_page_files, write_page_files
from tests.support import to_multiset, week_timestamp

SCHEMA = "amount decimal(30,2), day date, id bigint, note string, seen timestamp"
ROWS = [
    (
        Decimal("123456789012345678901.50"),
        date(2024, 2, 29),
        2**63 - 1,
        'say "1",\r\n\\ 🌱\x00',
        week_timestamp(0),
    ),
    (Decimal("0.00"), None, 0, "", None),
    (Decimal("0.00"), None, 0, "", None),
    (None, None, None, None, None),
    (None, None, 7, "true", week_timestamp(1)),
]


def test_rows_round_trip_through_write_read_and_cast(any_spark, tmp_path):
    pages_dir = tmp_path / "pages"
    write_page_files(
        create_small_dataframe(any_spark, ROWS, SCHEMA).coalesce(1),
        str(pages_dir),
        page_limit=2,
    )
    assert sorted(
        len(json.loads(file.read_text())) for file in pages_dir.glob("part-*")
    ) == [1, 2, 2]

    raw_df = read_page_files(any_spark, str(pages_dir))
    assert {data_type for _, data_type in raw_df.dtypes} == {"string"}
    assert to_multiset(cast_columns(raw_df, infer_types(raw_df))) == to_multiset(ROWS)


def test_columns_are_the_union_of_all_keys(spark, tmp_path):
    (tmp_path / "0.json").write_text('[{"b": 1e+20},\n {}]')
    (tmp_path / "1.json").write_text('[{"a.x": [true], "c": null}]')
    (tmp_path / "2.json").write_text("[]")
    df = read_page_files(spark, str(tmp_path))
    assert df.columns == ["a.x", "b", "c"]
    assert to_multiset(df) == to_multiset(
        [(None, "1e+20", None), (None, None, None), ("[true]", None, None)]
    )


def test_truncated_file_raises_error_with_filename(spark, tmp_path):
    # Simulate an interrupted download.
    (tmp_path / "cut.json").write_text('[{"a": 1}, {"a"')
    with pytest.raises(ValueError, match="cut.json is not a JSON array of objects"):
        read_page_files(spark, str(tmp_path))
