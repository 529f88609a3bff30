import re

import pytest

from staycast.llm import reports
from staycast.llm.__main__ import main
from tests.support import physical_plan, recorded_writes, read_table_rows


@pytest.mark.parametrize(
    "report", [reports.personal_data, reports.source_mix, reports.url_verdicts]
)
def test_dataframe_only_operators_avoid_python_execution_and_cross_joins(
    spark, sample_dir, report
):
    with recorded_writes() as writes:
        result_df = report(spark, sample_dir)
    for plan in (physical_plan(result_df), *(write.plan for write in writes)):
        assert not re.search(
            "Python|Arrow|Pandas|ExistingRDD|CartesianProduct|NestedLoopJoin", plan
        )


def test_cli_writes_report(spark, sample_dir, tmp_path):
    main(["secrets", "--data", sample_dir, "--result", f"{tmp_path}/secrets"])
    assert spark.read.parquet(f"{tmp_path}/secrets").count() == len(
        read_table_rows(sample_dir, "documents")
    )
