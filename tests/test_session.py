"""Jobs write under the session's shared folder and never reuse a folder."""

from __future__ import annotations

from reelcat.session import RECOMMENDED_CONF, new_table_path, work_root


def test_snapshots_go_under_the_shared_folder_and_never_repeat(spark):
    root = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert work_root(spark) == root
    first, second = new_table_path(spark, "films"), new_table_path(spark, "films")
    assert first.startswith(f"{root}/reelcat/films/") and second.startswith(f"{root}/reelcat/films/")
    assert first != second


def test_recommended_settings_keep_the_web_page_off_and_adaptive_execution_on():
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
