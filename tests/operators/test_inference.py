from decimal import Decimal

import pytest

from cadinho.functions.names import MissingColumnsError
from cadinho.operators import inference, profiling
from cadinho.operators.inference import InferenceConfig
from cadinho.session import create_small_dataframe
from tests.support import to_multiset, week_timestamp


@pytest.fixture
def late_stray(spark):
    """Return 100 rows where only the last has an invalid number and a non-null value in the sparse column."""
    rows = [(str(number), None, None) for number in range(1, 100)] + [
        ("n/a", "2024-01-01", None)
    ]
    return create_small_dataframe(
        spark, rows, "number string, sparse string, unused string"
    )


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (InferenceConfig(), "string"),
        (InferenceConfig(min_percent=99), "bigint"),
        (InferenceConfig(sample_size=5), "bigint"),
    ],
)
def test_infers_types_with_one_invalid_value(late_stray, settings, expected):
    assert inference.infer_types(late_stray, settings) == {
        "number": expected,
        "sparse": "date",
        "unused": "string",
    }


def test_falls_back_to_string_just_below_min_percent(late_stray):
    assert (
        inference.infer_types(
            late_stray.filter("number <> '1'"), InferenceConfig(min_percent=99)
        )["number"]
        == "string"
    )


def test_candidate_pruning_does_not_change_inferred_types(spark, tmp_path):
    columns = {
        "prose": "concat('plan ', id)",
        "mixed": "if(id % 2 = 0, '1', '2024-01-01')",
        "broken_line": "concat(id, '\\n')",
        "late_fraction": "if(id = 999, '1,5', string(id))",
        "late_word": "if(id = 999, 'x', string(id))",
        "late_date": "if(id = 999, '2024-01-01', NULL)",
    }
    spark.range(1000, numPartitions=2).selectExpr(*columns.values()).toDF(
        *columns
    ).write.parquet(str(tmp_path / "t"))
    df = spark.read.parquet(str(tmp_path / "t"))
    assert inference.find_candidate_columns(df) == [
        "late_fraction",
        "late_word",
        "late_date",
    ]
    expected = dict.fromkeys(columns, "string") | {
        "late_fraction": "decimal",
        "late_date": "date",
    }
    assert inference.infer_types(df) == expected
    assert inference.infer_types(df.select("prose")) == {"prose": "string"}


def test_sampled_type_check_reports_cast_failures(late_stray):
    report_df = inference.check_sampled_types({"t": late_stray}, 5)
    assert to_multiset(report_df.drop("table_name", "sample_values")) == to_multiset(
        [
            ("number", 5, "bigint", 1),
            ("sparse", 1, "date", 0),
            ("unused", 0, "string", 0),
        ]
    )


def test_protects_identifiers_and_still_infers_numeric_types(spark):
    df = create_small_dataframe(
        spark,
        [
            ("007", "9223372036854775808", "0", "0,5", "9" * 20),
            ("1", "1", "9223372036854775807", "1", "1.5"),
        ],
        "zeros string, huge string, count string, share string, amount string",
    )
    types = inference.infer_types(df, InferenceConfig(protect_identifiers=True))
    assert types == {
        "zeros": "string",
        "huge": "string",
        "count": "bigint",
        "share": "decimal",
        "amount": "decimal",
    }


def test_supports_special_column_names_and_preserves_non_string_columns(spark):
    column_names = ["a.b", "`", "taxa(r$)", "value", "column_name", "${x}", "loaded"]
    schema = ", ".join(f"c{index} string" for index in range(6)) + ", loaded timestamp"
    df = create_small_dataframe(spark, [(*"123456", week_timestamp(0))], schema).toDF(
        *column_names
    )
    typed_df = inference.cast_columns(df, inference.infer_types(df))
    assert typed_df.columns == column_names
    assert to_multiset(typed_df) == to_multiset([(1, 2, 3, 4, 5, 6, week_timestamp(0))])


@pytest.mark.parametrize("partitions", [7, 64])
def test_profile_is_independent_of_partitioning(late_stray, partitions):
    profiles = [
        profiling.profile_type_patterns({"t": late_stray.repartition(count)})
        for count in (1, partitions)
    ]
    assert to_multiset(profiles[0]) == to_multiset(profiles[1])


def test_empty_table_profile_has_zero_counts(spark):
    tables = {"t": create_small_dataframe(spark, [], "a string, n int")}
    assert to_multiset(profiling.profile_type_patterns(tables)) == to_multiset(
        [("t", "a", *[0] * 9)]
    )
    assert to_multiset(profiling.compute_column_stats(tables)) == to_multiset(
        [("t", "a", 0, 0, 0, 0, 0, None, None, 0)]
    )


def test_every_row_is_either_accepted_or_rejected(spark):
    df = create_small_dataframe(
        spark,
        [("1", "2,5"), ("2", None), (None, "1"), ("x", ""), ("x", "")],
        "id string, sum string",
    )
    accepted_df, rejected_df = inference.split_by_cast_validity(
        df, {"id": "bigint", "sum": "decimal"}, required=["id"]
    )
    assert to_multiset(accepted_df) == to_multiset([(1, Decimal("2.50")), (2, None)])
    assert to_multiset(rejected_df) == to_multiset(
        [(None, "1", "id"), ("x", "", "id,sum"), ("x", "", "id,sum")]
    )


def test_cast_columns_raises_on_missing_column(late_stray):
    with pytest.raises(MissingColumnsError, match="absent"):
        inference.cast_columns(late_stray, {"absent": "string"})


@pytest.mark.parametrize(
    "settings", [{"min_percent": 0}, {"min_percent": 101}, {"sample_size": 0}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        InferenceConfig(**settings)
