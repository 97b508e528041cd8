"""Session helpers: recommended settings never override the session's own values, and run
folders live under the shared checkpoint folder."""

from __future__ import annotations

from paymart.session import RECOMMENDED_CONF, apply_recommended_conf, new_work_dir, shared_dir


def test_recommended_conf_only_fills_unset_keys(spark):
    key = "spark.sql.adaptive.skewJoin.enabled"
    spark.conf.set(key, "false")
    try:
        apply_recommended_conf(spark)
        assert spark.conf.get(key) == "false"
        for k in RECOMMENDED_CONF:
            assert spark.conf.get(k, None) is not None
    finally:
        spark.conf.set(key, "true")


def test_run_folders_are_fresh_and_under_the_shared_folder(spark):
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b
    assert a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))
