"""Physical plan shape: pruned scans, pushed filters, one shuffle for the collapse, no Python."""

from __future__ import annotations

from trendspark import queries

from .conftest import sf


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_build_videos_plan(spark):
    p = plan(queries.build_videos(spark, sf("sf0.001")))
    assert "PythonUDF" not in p and "BatchEvalPython" not in p
    assert "SortMergeJoin" not in p  # the category lookup is small, so it is broadcast
    pushed = formatted(queries.build_videos(spark, sf("sf0.001"))).split("PushedFilters: [")[1].split("]")[0]
    for f in ("IsNotNull(video_id)", "IsNotNull(channelTitle)", "IsNotNull(tags)", "Not(EqualTo(view_count,0))"):
        assert f in pushed
    assert "description" not in p.split("ReadSchema:")[1].split("\n")[0]
    # One shuffle on the snapshot side: no separate deduplication, and the
    # collapse reuses the partitioning when the input had to be spread out.
    assert p.count("Exchange hashpartitioning(video_id") == 1


def test_top_k_is_not_a_global_sort(spark):
    p = plan(queries.video_top_views(spark, sf("sf0.001")))
    assert "TakeOrderedAndProject" in p


def test_column_pruning_for_narrow_query(spark):
    p = plan(queries.profile_distinct_values(spark, sf("sf0.001")))
    assert "ReadSchema: struct<items:" in p


def test_best_per_group_uses_aggregates_not_global_windows(spark):
    p = plan(queries.language_top_channel(spark, sf("sf0.001")))
    assert "Window" not in p


def test_top_n_per_group_limits_before_shuffle(spark):
    p = plan(queries.top_videos_per_category(spark, sf("sf0.001")))
    assert "WindowGroupLimit" in p


def test_cleaning_runs_in_whole_stage_codegen(spark):
    df = queries.clean_snapshots(spark, sf("sf0.001"))
    df.collect()
    p = plan(df).split("Initial Plan")[0]
    project_lines = [line for line in p.splitlines() if "Project [" in line and "CASE WHEN" in line]
    assert project_lines and all(line.lstrip(" :+-").startswith("*(") for line in project_lines)
