"""Test that materialized steps clean up their intermediate files in shared storage."""

from __future__ import annotations

from netweft.llm.runtime import run_materialized_steps, materialize_to_storage
from netweft.sources.files import SharedPath


def test_deletes_intermediate_files_and_keeps_input_and_final_result(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    files = []

    def double_ids(df):
        intermediate_df = materialize_to_storage(df.selectExpr("2 * id as id"))
        files.extend([df.inputFiles()[0], intermediate_df.inputFiles()[0]])
        return intermediate_df

    result_df = run_materialized_steps(
        spark.read.parquet(str(tmp_path / "input")), [double_ids] * 3
    )

    assert sorted(row.id for row in result_df.collect()) == [0, 8, 16]
    assert [SharedPath(spark, file).exists() for file in files] == [True] + [False] * 5
