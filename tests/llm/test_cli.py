import pytest
from pyspark.errors import AnalysisException

from lapledger.llm import cli, queries
from tests.compare import collect_sorted_rows


def test_writes_query_result_and_fails_if_output_exists(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    output_dir = str(tmp_path / "verdicts")
    cli.main(["rule_verdicts", data_dir, output_dir])
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == collect_sorted_rows(
        queries.rule_verdicts(spark, data_dir)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(["token_counts", data_dir, output_dir])
