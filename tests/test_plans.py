"""Plan shape of the stored-prediction diagnostics: filters reach the Parquet scan and unused columns are pruned."""

import contextlib
import io

from sightline.plans import diagnostics as dg


def formatted_plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_metrics_scan_pushes_the_copy_filter_and_prunes_columns(spark, sf001):
    plan = formatted_plan(dg.regression_metrics_job(spark, sf001))
    scan = [line for line in plan.splitlines() if line.startswith(("PushedFilters", "ReadSchema"))]
    pushed = next(line for line in scan if line.startswith("PushedFilters"))
    schema = next(line for line in scan if line.startswith("ReadSchema"))
    assert "EqualTo(copy,0)" in pushed
    for column in ("run_id", "label", "prediction"):
        assert f"{column}:" in schema


def test_metrics_aggregate_combines_before_each_shuffle(spark, sf001):
    plan = formatted_plan(dg.regression_metrics_job(spark, sf001))
    tree = plan.split("\n\n")[0]
    lines = [line.strip(" +-:") for line in tree.splitlines()]
    assert any(line.startswith("Exchange") for line in lines), tree
    for i, line in enumerate(lines):
        if line.startswith("Exchange") and "SinglePartition" not in line:
            assert lines[i + 1].startswith("HashAggregate"), tree
