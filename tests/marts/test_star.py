from cadinho.marts import star
from cadinho.session import create_small_dataframe
from tests.support import to_multiset


def test_reports_foreign_keys_with_missing_or_duplicate_dimension_rows(
    spark, warehouse
):
    gold = warehouse.gold
    for table in star.FACTS.values():
        gold.replace(
            table,
            create_small_dataframe(
                spark, [(1, 7), (2, 7)], "recipient_key bigint, programme_key bigint"
            ),
        )
    gold.replace(
        star.RECIPIENTS,
        create_small_dataframe(spark, [(1,), (3,), (3,)], "recipient_key bigint"),
    )
    gold.replace(
        star.PROGRAMMES,
        create_small_dataframe(spark, [(7,), (7,)], "programme_key bigint"),
    )
    assert to_multiset(star.find_broken_references(gold)) == to_multiset(
        [(star.RECIPIENTS, 2, 2, 0), (star.PROGRAMMES, 7, 4, 2)]
    )
