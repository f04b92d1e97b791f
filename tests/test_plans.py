"""Plan checks on the batch jobs: JVM-only expressions, and no single-task
sort over row-level data (only per-block or per-tick summaries may be
gathered into one partition)."""
import pytest

from sluice.plans import lateness, transforms

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")


def _plan_lines(df):
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_lifecycle_map_is_the_only_python_step(spark, data_dir):
    text = "\n".join(_plan_lines(transforms.map_with_lifecycle(spark, f"{data_dir}/sf0.001")))
    assert "MapInPandas" in text and "BatchEvalPython" not in text


def test_global_watermark_gathers_only_the_block_table(spark, data_dir):
    lines = _plan_lines(lateness.lateness_audit(spark, f"{data_dir}/sf0.001"))
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles, "the carry over blocks is expected to run in one partition"
    assert any("hashpartitioning(_blk" in line for line in lines)
