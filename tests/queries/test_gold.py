import shutil

from cadinho.queries import gold
from cadinho.queries.inputs import TYPED_LINEAGE


def test_missing_or_unreadable_table_blocks_only_downstream_tables(
    spark, data_root, tmp_path
):
    for table in set(TYPED_LINEAGE.tables) - {"programa", "plano_acao_meta"}:
        shutil.copyfile(
            data_root / "sf0.001" / f"{table}.parquet", tmp_path / f"{table}.parquet"
        )
    (tmp_path / "plano_acao_meta.parquet").write_text(
        "made up for the test, and no Parquet"
    )

    statuses = dict(
        gold.cascade(spark, str(tmp_path)).select("table_name", "status").collect()
    )
    unwritten_statuses = {
        "programa": "skipped",
        "plano_acao_meta": "failed",
        "plano_acao_meta_acao": "blocked",
    }
    assert (
        statuses == dict.fromkeys(TYPED_LINEAGE.tables, "written") | unwritten_statuses
    )
