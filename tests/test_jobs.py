"""Jobs without reference SQL, checked against brute-force versions, exact
round trips or held-out accuracy."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from funnelkit.plans import jobs, mobile
from funnelkit.plans.analytics import install_fraud_model
from funnelkit.plans.affiliate import paylater_leads
from funnelkit.sources.tables import Tables


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def _keyset(df, cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_mobile_events_one_row_per_key(spark, sf):
    ev = jobs.mobile_events_job(spark, sf)
    assert ev.count() == ev.select(*mobile.EVENT_KEY).distinct().count()
    assert ev.count() == ev.select("event_key").distinct().count()


def test_mobile_events_stream_equals_batch(spark, sf):
    batch = jobs.mobile_events_job(spark, sf)
    stream = jobs.mobile_events_stream_job(spark, sf)
    assert _keyset(stream, mobile.EVENT_KEY) == _keyset(batch, mobile.EVENT_KEY)
    assert stream.count() == batch.count()


def test_install_counts_stream_counts_each_install_once(spark, sf):
    got = {(r.window_start, r.media_source): r.installs for r in jobs.install_counts_stream_job(spark, sf).collect()}
    ev = mobile.flatten_events(Tables(spark, sf).af_events.where(F.col("feed") == "installs"))
    want = (ev.where(F.col("event_name") == "install").distinct()
            .groupBy(F.date_trunc("hour", F.col("event_time").cast("timestamp")).cast("timestamp_ntz").alias("w"), "media_source")
            .count().collect())
    assert got == {(r.w, r.media_source): r["count"] for r in want}


def test_lead_stream_drops_exact_redeliveries(spark, sf):
    got = jobs.lead_stream_landing_job(spark, sf)
    distinct_docs = Tables(spark, sf).lead_raw.select("json_data").distinct()
    assert got.count() == distinct_docs.count()
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, paylater_leads(distinct_docs).collect()), key=str)


def test_land_mobile_feed_round_trip(spark, sf):
    landed = jobs.land_mobile_feed_job(spark, sf)
    src = mobile.feed_partitions(Tables(spark, sf).af_events, "installs", jobs.DEFAULT_AS_OF)
    assert landed.count() == src.count()
    docs = [json.loads(r.json_data) for r in landed.collect()]
    assert all(set(d) == set(mobile.FEED_KEYS) for d in docs)
    want = sorted((tuple(r) for r in src.select(*mobile.FEED_KEYS).collect()), key=str)
    assert sorted((tuple(d[k] for k in mobile.FEED_KEYS) for d in docs), key=str) == want


def test_mobile_feed_daily_run_equals_flattening_of_two_days(spark, sf):
    got = jobs.mobile_feed_daily_run_job(spark, sf)
    af = Tables(spark, sf).af_events
    two = af.where(F.col("feed").isin(*mobile.EVENT_FEEDS) & F.col("dt").isin("2024-03-30", "2024-03-31"))
    want = mobile.mobile_events(two)
    assert _keyset(got, mobile.EVENT_KEY) == _keyset(want, mobile.EVENT_KEY)


def test_report_text_export_round_trip(spark, sf):
    back = jobs.report_text_export_job(spark, sf)
    src = jobs.affiliate_report_job(spark, sf)
    assert back.columns == src.columns and back.count() == src.count()


def test_distinct_devices_approx_within_error(spark, sf):
    approx = {(r.install_date, r.media_source): r.devices for r in jobs.distinct_devices_approx_job(spark, sf).collect()}
    ev = jobs.mobile_event_rows(spark, sf).where(F.col("event_name") == "install")
    exact = {(r.d, r.media_source): r.n for r in ev.groupBy(F.to_date("event_time").alias("d"), "media_source")
             .agg(F.countDistinct("appsflyer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - n) <= 0.05 * n for k, n in exact.items() if n <= 100)


def test_stage_quantiles_rank_error(spark, sf):
    got = {r.apl_bod01_channel: r for r in jobs.stage_duration_quantiles_approx_job(spark, sf).collect()}
    d = jobs.crm.clean_applications(Tables(spark, sf).applications)
    vals = {}
    for r in d.select("apl_bod01_channel", jobs.crm.minutes_between("apl_bod01_bod02_dtm", "apl_bod02_dtm").alias("m")).collect():
        if r.m is not None:
            vals.setdefault(r.apl_bod01_channel, []).append(r.m)
    assert got.keys() == vals.keys()
    for ch, xs in vals.items():
        xs.sort()
        n = len(xs)
        assert got[ch].n == n
        for q, v in ((0.5, got[ch].p50_minutes), (0.9, got[ch].p90_minutes)):
            assert v in xs
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_fraud_score_auc_on_holdout(spark, sf):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    _, _, scored = install_fraud_model(jobs.mobile_event_rows(spark, sf))
    held = scored.where(F.col("is_holdout"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(held)
    assert auc >= 0.75


def test_device_components_fixed_point(spark, sf):
    comps = jobs.device_user_components_job(spark, sf)
    from funnelkit.plans.analytics import identity_edges
    edges = identity_edges(jobs.mobile_event_rows(spark, sf), Tables(spark, sf).app_logins)
    c = comps.select("node", "component")
    j = (edges.join(c.withColumnRenamed("node", "src").withColumnRenamed("component", "c1"), "src")
         .join(c.withColumnRenamed("node", "dst").withColumnRenamed("component", "c2"), "dst"))
    assert j.where(F.col("c1") != F.col("c2")).count() == 0
    assert comps.where(F.col("component") > F.col("node")).count() == 0


def test_last_touch_one_row_per_key(spark, sf):
    out = jobs.last_touch_attribution_job(spark, sf)
    lower = jobs.funnel.lower_funnel(jobs.build_funnel(spark, sf))
    assert out.count() == out.select("funnel_key").distinct().count() == lower.select("funnel_key").distinct().count()


def test_last_touch_matches_six_branch_form(spark, sf):
    """The routed single join equals the plain form: six left joins against all
    touches, unioned, then the first source (NULL last) and newest touch."""
    from functools import reduce
    from pyspark.sql import Window
    from funnelkit.plans import touches as tp

    lower = jobs.funnel.lower_funnel(jobs.build_funnel(spark, sf))
    t = Tables(spark, sf)
    allt = tp.touchpoints(jobs.mobile_event_rows(spark, sf), t.app_logins, t.web_leads)
    got = {(r.funnel_key, r.source_system, r.lead_timestamp)
           for r in tp.last_touch_attribution(lower, tp.touch_dedup_daily(allt)).collect()}

    def branch(feed, prod, plat, day_cond):
        tt = allt.where(F.col("source_system") == feed).select(
            F.col("source_system").alias("s"), F.col("lead_timestamp").alias("ts"), F.col("cuid").alias("tc"))
        cond = ((lower["cuid"] == tt["tc"]) & day_cond(tt) & (lower["platform_onl_sale"] == plat)
                & (lower["product_type"] == prod))
        return lower.join(tt, cond, "left").select("funnel_key", "s", "ts")

    def app_day(tt):
        return F.to_date(lower["date_gma_first_touchpoint"]) == F.to_date(tt["ts"])

    def web3(tt):
        return F.to_date(lower["date_bod0"]).between(F.to_date(tt["ts"]), F.date_add(F.to_date(tt["ts"]), 3))

    def web0(tt):
        return F.to_date(lower["date_bod0"]) == F.to_date(tt["ts"])

    def fixed(label, cond):
        return lower.where(cond).select("funnel_key", F.lit(label).alias("s"),
                                        F.lit(None).cast("timestamp_ntz").alias("ts"))

    parts = [branch("appsflyer", "Cashloan", "HAPP", app_day), branch("appsflyer", "Card", "HAPP", app_day),
             branch("cashloan_ldp", "Cashloan", "Web", web3), branch("cc_ldp", "Card", "Web", web0),
             fixed("capp", (F.col("platform_onl_sale") == "CAPP") & (F.col("product_type") == "Cashloan")),
             fixed("others", ~F.col("platform_onl_sale").isin("CAPP", "HAPP", "Web") & (F.col("product_type") == "Cashloan"))]
    u = reduce(lambda a, b: a.unionByName(b), parts)
    w = Window.partitionBy("funnel_key").orderBy(F.col("s").asc_nulls_last(), F.col("ts").desc_nulls_first())
    want = {(r.funnel_key, r.s, r.ts) for r in u.withColumn("rn", F.row_number().over(w)).where("rn = 1").collect()}
    assert got == want
    assert any(s is not None for _, s, _ in got)


def test_raw_feed_db_export_round_trip(spark, sf):
    back = jobs.raw_feed_db_export_job(spark, sf)
    landed = jobs.land_mobile_feed_job(spark, sf)
    assert sorted(map(lambda r: json.dumps(json.loads(r[0]), sort_keys=True), back.collect())) == \
        sorted(map(lambda r: json.dumps(json.loads(r[0]), sort_keys=True), landed.collect()))


def test_first_login_spans_from_stages_equal_funnel(spark, sf):
    from funnelkit.plans import mobile as mb
    t = Tables(spark, sf)
    ev = jobs.mobile_event_rows(spark, sf)
    via_stages = mb.first_login_attribution(t.app_logins, ev, jobs._stages(spark, sf, jobs.DEFAULT_AS_OF))
    via_funnel = mb.first_login_attribution(t.app_logins, ev, jobs.build_funnel(spark, sf))
    assert sorted(map(tuple, via_stages.collect()), key=str) == sorted(map(tuple, via_funnel.collect()), key=str)


def test_acquisition_funnel_stitch_rules(spark, data_root):
    from pyspark.sql import Row
    from funnelkit.plans.funnel import acquisition_funnel
    small = f"{data_root}/sf0.001"
    s_schema = jobs.scoring_to_offer_job(spark, small).schema
    a_schema = jobs.application_stages_job(spark, small).schema

    def frame(schema, rows):
        from pyspark.sql.types import StructType
        schema = StructType([f.__class__(f.name, f.dataType, True) for f in schema.fields])
        names = schema.fieldNames()
        return spark.createDataFrame([Row(*[r.get(n) for n in names]) for r in rows], schema)
    # Made-up scoring and application rows for the test.
    scored = frame(s_schema, [
        dict(onl_bod0_key=1, onl_offer_id="o1", onl_id_cuid="s1", key_skp_client=11, proc_bod0_channel="Auto",
             trigger_skp_credit_type=2, trigger_bod1_channel="Web", onl_bod0_trigger_source="WEB", onl_bod0_offer_type="ACL"),
        dict(onl_bod0_key=2, onl_offer_id=None, onl_id_cuid="s2", key_skp_client=12, proc_bod0_channel="Web",
             onl_bod0_trigger_source="WEB", proc_f_onl_sa_consult="SA", onl_bod0_offer_type="CCX"),
    ])
    stages = frame(a_schema, [
        dict(key_skp_credit_case=100, key_skf_head_bod0=1, apl_off_id="o1", key_id_cuid="a1", key_skp_client=21,
             proc_bod01_channel="Web", apl_consult_channel="MOBILE_APP"),
        dict(key_skp_credit_case=200, key_skf_head_bod0=2, apl_off_id=None, key_id_cuid="a2", key_skp_client=22,
             proc_bod01_channel="EPOS", bod01_code_employee_consult="SYSAPI"),
    ])
    out = {(r.onl_bod0_key, r.key_skp_credit_case): r for r in acquisition_funnel(scored, stages).collect()}
    assert set(out) == {(1, 100), (2, None), (None, 200)}        # a NULL offer id never matches
    m = out[(1, 100)]
    assert (m.key_id_cuid, m.key_skp_client) == ("a1", 21)        # the application's ids win
    assert m.proc_bod0_channel_new == "Web" and m.digital_flag_initiated == 1
    assert out[(2, None)].key_id_cuid == "s2" and out[(2, None)].digital_flag_initiated == 0
    assert out[(None, 200)].digital_flag_initiated == 1           # e-POS API user
    assert len({r.funnel_key for r in out.values()}) == 3


def test_scoring_to_offer_guards(spark, data_root):
    import datetime as dt
    from pyspark.sql import Row
    from pyspark.sql.types import StructType
    from funnelkit.plans import crm
    small = f"{data_root}/sf0.001"
    t = Tables(spark, small)

    def frame(schema, rows):
        schema = StructType([f.__class__(f.name, f.dataType, True) for f in schema.fields])
        return spark.createDataFrame([Row(*[r.get(n) for n in schema.fieldNames()]) for r in rows], schema)
    ts = dt.datetime(2024, 3, 1, 10)
    # Made-up cleaned scorings, limits, offers and staff for the test.
    sc = frame(crm.clean_scorings(t.scorings).schema, [
        dict(skf_approval_process_head=1, apl_bod0_dtm=ts, apl_bod0_offer_type="ACL", apl_bod0_channel="WEB",
             apl_bod0_trigger_source="WEB", apl_f_bod0_approved=1, id_limit_bulk="b1", output_limit_type="L",
             apl_bod0_sa_code="DSK9", skp_client=1),
        dict(skf_approval_process_head=2, apl_bod0_dtm=ts, apl_bod0_offer_type="BNPL", apl_bod0_channel="Icash",
             apl_f_bod0_approved=1, id_limit_bulk="b2", output_limit_type="L", skp_client=2),
        dict(skf_approval_process_head=3, apl_bod0_dtm=ts, apl_bod0_offer_type="CCX", apl_bod0_channel="MOB_APP",
             apl_f_bod0_approved=0, id_limit_bulk="b1", output_limit_type="L", skp_client=3),
    ])
    apps = frame(crm.clean_applications(t.applications, extra=True).schema, [])
    limits = spark.createDataFrame([
        ("b1", "L", "ONLINE", "lim1", ts), ("b2", "L", "MASTER", "lim2", ts), ("b1", "L", "online", "lim3", ts)],
        "id_limit_bulk string, code_type_limit string, code_sub_type_limit string, id_source string, dtime_modified timestamp_ntz")
    offers = spark.createDataFrame([
        ("o1", "ACL", "ORBP", None, "lim1"), ("o1s", "ACL", "PRE_SCORING", None, "lim1"),
        ("o2", "BNPL", "ORBP", "BNPL_PRODUCT_OFFER", "lim2"), ("o2a", "BNPL", "ORBP", "BNPL_ACCOUNT_OFFER", "lim2")],
        "ca_off_id string, ca_type string, ca_f_orbp string, ca_offer_type_code string, ca_lim_id string")
    staff = spark.createDataFrame([(7, "DSK9")], "skp_employee long, code_employee string")
    out = {r.onl_bod0_key: r for r in crm.scoring_to_offer(sc, apps, offers, limits, staff).collect()}
    assert (out[1].onl_offer_id, out[1].proc_bod0_channel, out[1].proc_f_onl_sa_consult) == ("o1", "DSA", "DSK")
    assert (out[2].onl_offer_id, out[2].proc_bod0_channel) == ("o2a", "Auto")
    assert (out[3].onl_offer_id, out[3].proc_bod0_channel, out[3].onl_bod0_f_base) == (None, "Mobile App", 1)
    assert len(out) == 3


def test_streams_restart_without_loss_or_duplicates(spark, data_root, tmp_path):
    small = f"{data_root}/sf0.001"
    for job in (jobs.mobile_events_stream_job, jobs.lead_stream_landing_job, jobs.install_counts_stream_job,
                jobs.ad_restatement_stream_job):
        work = str(tmp_path / job.__name__)
        first = sorted(map(tuple, job(spark, small, work_dir=work).collect()), key=str)
        again = sorted(map(tuple, job(spark, small, work_dir=work).collect()), key=str)
        assert first == again, job.__name__


def test_application_stages_rules(spark, data_root):
    import datetime as dt
    from pyspark.sql import Row
    from pyspark.sql.types import StructType
    from funnelkit.plans import crm
    small = f"{data_root}/sf0.001"
    t = Tables(spark, small)

    def frame(schema, rows):
        schema = StructType([f.__class__(f.name, f.dataType, True) for f in schema.fields])
        return spark.createDataFrame([Row(*[r.get(n) for n in schema.fieldNames()]) for r in rows], schema)
    d = dt.datetime
    # Made-up cleaned applications, offer links and staff for the test.
    apps = frame(crm.clean_applications(t.applications, extra=True).schema, [
        dict(skp_credit_case=1, skp_credit_type=2, apl_bod01_channel="CLW_ONLINE", apl_consult_skp_employee=7,
             apl_bod02_channel="MOBILE_APP", apl_sign_channel="ESIGN",
             apl_bod01_bod02_dtm=d(2024, 3, 1, 10, 0, 0), apl_bod02_dtm=d(2024, 3, 1, 10, 1, 30)),
        dict(skp_credit_case=2, skp_credit_type=1, apl_bod01_channel="TLS_BT", apl_sign_channel="SA"),
        dict(skp_credit_case=3, skp_credit_type=0, apl_bod01_channel="OTHER"),                # unknown credit type
        dict(skp_credit_case=80000000013, skp_credit_type=2),                                 # excluded case
    ])
    links = frame(crm.clean_offer_links(t.offer_links).schema, [
        dict(skp_credit_case=1, ca_off_id="o1", skf_approval_process_head=10, ca_start_dt=d(2024, 2, 1)),
        dict(skp_credit_case=1, ca_off_id="old", skf_approval_process_head=11, ca_start_dt=d(2023, 1, 1)),  # outside window
        dict(skp_credit_case=2, ca_off_id="o2", skf_approval_process_head=12, ca_start_dt=d(2024, 6, 1)),
        dict(skp_credit_case=2, ca_off_id="o3", skf_approval_process_head=13, ca_start_dt=d(2024, 7, 10)),  # past +100 days
    ])
    staff = spark.createDataFrame([(7, "FTL001")], "skp_employee long, code_employee string")
    out = {r.key_skp_credit_case: r for r in crm.application_stages(apps, links, staff).collect()}
    assert set(out) == {1, 2}
    a, b = out[1], out[2]
    assert (a.apl_off_id, a.key_skf_head_bod0, a.proc_bod01_channel, a.proc_bod02_channel, a.proc_sign_channel,
            a.mins_bod1_bod2, a.bod01_code_employee_consult) == ("o1", 10, "DSA", "Mobile App", "Without_SA", 2, "FTL001")
    assert (b.apl_off_id, b.proc_bod01_channel, b.proc_sign_channel) == ("o2", "TLS", "With_SA")


def test_partner_funnel_guarded_stitch(spark, data_root):
    import datetime as dt
    from pyspark.sql import Row
    from pyspark.sql.types import StructType
    from funnelkit.plans.affiliate import partner_funnel
    small = f"{data_root}/sf0.001"
    t = Tables(spark, small)

    def frame(schema, rows):
        schema = StructType([f.__class__(f.name, f.dataType, True) for f in schema.fields])
        return spark.createDataFrame([Row(*[r.get(n) for n in schema.fieldNames()]) for r in rows], schema)
    far = dt.datetime(3000, 1, 1)
    # Made-up pay-later scorings and contracts for the test.
    sc = frame(t.scorings.schema, [
        dict(skf_approval_process_head=1, id_cuid="c1", id_ca_off="o1", text_apl_bod0_offer_type="BNPL",
             text_apl_bod0_trigger_source="AFF_NOVA", dtime_apl_bod0=dt.datetime(2024, 3, 1), num_apl_f_bod0_approved=0),
        dict(skf_approval_process_head=2, id_cuid="c2", id_ca_off="o2", text_apl_bod0_offer_type="BNPL",
             text_apl_bod0_trigger_source="DIRECT", dtime_apl_bod0=dt.datetime(2024, 3, 2), num_apl_f_bod0_approved=1),
        dict(skf_approval_process_head=3, id_cuid="c3", id_ca_off="o3", text_apl_bod0_offer_type="ACL",
             text_apl_bod0_trigger_source="AFF_NOVA"),
    ])
    ap = frame(t.applications.schema, [
        dict(skp_credit_case=10, id_cuid="x1", num_apl_contract="K10", code_apl_prod_gr="BNPL", id_ca_off_bnpl="o1",
             dtime_apl_bod02=dt.datetime(2024, 3, 3), dtime_apl_approve=far, dtime_apl_sign=far,
             text_contract_status="Active", code_salesroom_onboarding="AFF_ORBIT"),
        dict(skp_credit_case=20, id_cuid="x2", num_apl_contract="K20", code_apl_prod_gr="BNPL", id_ca_off_bnpl="o2",
             dtime_apl_bod02=dt.datetime(2024, 3, 4), dtime_apl_approve=far, dtime_apl_sign=far,
             text_contract_status="Closed"),
    ])
    got = sorted(((r.cuid, r.scoring_id, r.skp_credit_case, r.flag_scoring_approved_bnpl, r.f_sign_active_contract,
                   r.partner) for r in partner_funnel(sc, ap).collect()), key=str)
    assert got == sorted([
        ("c1", "1", 10, 0, 1, "ORBIT"),     # partner source matches; the salesroom label wins
        ("c2", "2", None, 1, 0, None),      # other trigger source: never matches
        ("x2", "K20", 20, 1, 0, None),      # contract without a scoring: stage 2 counts as approved
    ], key=str)


def test_mobile_feed_daily_run_twice_same_table(spark, data_root, tmp_path):
    small = f"{data_root}/sf0.001"
    work = str(tmp_path / "daily")
    first = sorted(map(tuple, jobs.mobile_feed_daily_run_job(spark, small, work_dir=work).collect()), key=str)
    again = sorted(map(tuple, jobs.mobile_feed_daily_run_job(spark, small, work_dir=work).collect()), key=str)
    assert first == again
