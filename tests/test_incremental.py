"""Incremental runs: replaying a run changes nothing, and later runs merge."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelkit.operators.storage import VersionedTable
from funnelkit.plans import funnel, jobs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_funnel_rerun_changes_nothing(spark, data_root, tmp_path):
    sf = f"{data_root}/sf0.001"
    path = str(tmp_path / "funnel")
    first = _rows(jobs.acquisition_funnel_job(spark, sf, table_path=path))
    second = _rows(jobs.acquisition_funnel_job(spark, sf, table_path=path))
    assert first == second
    assert jobs.funnel_table(spark, path).current_version() == 2


def test_funnel_keys_are_never_duplicated_by_merge(spark, data_root, tmp_path):
    sf = f"{data_root}/sf0.001"
    path = str(tmp_path / "funnel")
    jobs.acquisition_funnel_job(spark, sf, table_path=path)
    out = jobs.acquisition_funnel_job(spark, sf, table_path=path)
    full = jobs.build_funnel(spark, sf)
    # Incremental runs only add or replace keys: every key of the full build is present, once.
    assert sorted(r[0] for r in out.select(funnel.FUNNEL_KEY).collect()) == \
        sorted(set(r[0] for r in full.select(funnel.FUNNEL_KEY).collect()))


def test_one_row_per_install(spark, data_root, tmp_path):
    sf, path = f"{data_root}/sf0.01", str(tmp_path / "installs")
    first = _rows(jobs.install_attribution_job(spark, sf, table_path=path))
    keys = [(r.install_date, r.appsflyer_id) for r in jobs.device_latest_install_job(spark, sf).collect()]
    assert sorted((r[0], r[1]) for r in first) == sorted(keys)
    assert _rows(jobs.install_attribution_job(spark, sf, table_path=path)) == first


def test_recent_change_stops_the_funnel_build_before_any_write(spark, data_root, tmp_path):
    sf, table = f"{data_root}/sf0.001", tmp_path / "funnel"
    log = spark.read.parquet(f"{sf}/change_log.parquet")
    watched = log.where("owner = 'CRM_CORE' AND object_name = 'SCORING_PACKAGE' AND object_type = 'PACKAGE' AND status = 'VALID'")
    changed = watched.agg(F.max("last_ddl_time")).first()[0]
    with pytest.raises(RuntimeError, match="change gate closed"):
        jobs.funnel_build_run_job(spark, sf, changed + dt.timedelta(days=5), table_path=str(table))
    assert not table.exists()
    assert jobs.funnel_build_run_job(spark, sf, table_path=str(table)).count() > 0


def test_first_login_rerun_changes_nothing(spark, data_root, tmp_path):
    sf = f"{data_root}/sf0.001"
    path = str(tmp_path / "fl")
    a = _rows(jobs.first_login_attribution_job(spark, sf, table_path=path))
    b = _rows(jobs.first_login_attribution_job(spark, sf, table_path=path))
    assert a == b


def _install_files(path):
    return {str(f.relative_to(path)): f.stat().st_mtime_ns for f in path.glob("rows/*/install_date=*/*.parquet")}


def test_later_install_run_writes_only_recent_days(spark, data_root, tmp_path):
    sf, path = f"{data_root}/sf0.001", tmp_path / "installs"
    jobs.install_attribution_job(spark, sf, table_path=str(path))
    before = _install_files(path)
    jobs.install_attribution_job(spark, sf, table_path=str(path))
    after = _install_files(path)
    written = {name.split("install_date=")[1][:10] for name in after.keys() - before.keys()}
    assert before.items() <= after.items() and written and min(written) >= "2024-03-17"


def test_rebuilt_funnel_holds_nothing_old(spark, data_root, tmp_path):
    sf, path = f"{data_root}/sf0.001", str(tmp_path / "funnel")
    fresh = _rows(jobs.acquisition_funnel_job(spark, sf))
    old = jobs.acquisition_funnel_job(spark, sf).withColumn(funnel.FUNNEL_KEY, F.concat(F.lit("old-"), funnel.FUNNEL_KEY))
    jobs.funnel_table(spark, path).rebuild(old)
    assert _rows(jobs.acquisition_funnel_job(spark, sf, table_path=path, rebuild=True)) == fresh


def test_audience_export_saves_the_rows_of_a_stored_query(spark, data_root, tmp_path):
    sf, target = f"{data_root}/sf0.01", str(tmp_path / "audience")
    (tmp_path / "query.sql").write_text("SELECT cuid, count(*) AS n FROM app_logins GROUP BY cuid")
    got = jobs.audience_export_job(spark, sf, str(tmp_path / "query.sql"), target)
    want = spark.read.parquet(f"{sf}/app_logins.parquet").groupBy("cuid").count()
    assert _rows(got) == _rows(want) == _rows(VersionedTable(spark, target).read())
    with pytest.raises(Exception, match="missing.sql"):
        jobs.audience_export_job(spark, sf, str(tmp_path / "missing.sql"), target)
    assert VersionedTable(spark, target).current_version() == 1


def test_post_attribution_landing_holds_the_last_two_days(spark, data_root):
    sf = f"{data_root}/sf0.01"
    want = spark.read.parquet(f"{sf}/af_events.parquet").where(
        "feed = 'post_attribution_installs' AND dt IN (DATE '2024-03-30', DATE '2024-03-31')")
    got = jobs.post_attribution_landing_job(spark, sf).select(
        F.get_json_object("json_data", "$.appsflyer_id"), F.get_json_object("json_data", "$.event_time"))
    assert _rows(got) == _rows(want.select("appsflyer_id", "event_time"))
