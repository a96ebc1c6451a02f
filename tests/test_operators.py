"""Operators on small hand-built rows, including NULLs and repeats."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelkit.functions.columns import extract_click_id, minutes_between, surrogate_key
from funnelkit.functions.json_fields import flatten_json
from funnelkit.operators import graph, storage
from funnelkit.operators.graph import connected_components
from funnelkit.operators.quality import accepted_values, change_gate, key_check, source_freshness
from funnelkit.operators.ranking import latest_per_key, top_per_group
from funnelkit.operators.storage import VersionedTable
from funnelkit.operators.upsert import merge_rows, merge_upsert
from funnelkit.plans import mobile
from funnelkit.plans.funnel import stitch_full_outer

T = dt.datetime


def test_click_id_rules(spark):
    urls = [("https://x/?a=1&clickid=abc&b=2",), ("https://x/?my_clickid=zz",), ("https://x/?clickid=&b=1",),
            ("https://x/?b=1",), (None,), ("https://x/?clickid=a%20b",)]
    df = spark.createDataFrame(urls, "u string")
    got = [r[0] for r in df.select(extract_click_id("u")).collect()]
    assert got == ["abc", "zz", None, None, None, "a%20b"]


def test_minutes_round_half_away_from_zero(spark):
    base = T(2024, 1, 1, 10, 0, 0)
    rows = [(base, base + dt.timedelta(seconds=s)) for s in (89, 90, -90, 0)] + [(base, None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(minutes_between("a", "b")).collect()] == [1, 2, -2, 0, None]


def test_surrogate_key_is_null_safe_and_unambiguous(spark):
    rows = [("a", None), (None, "a"), ("a-", ""), ("a", "-"), ("", None), (None, None)]
    df = spark.createDataFrame(rows, "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert len(set(keys)) == len(rows)


def test_flatten_json_rules(spark):
    # Made-up documents for the test: a string, a written decimal, a list, an object,
    # a JSON null, a missing key, an empty string and a truncated document.
    docs = ['{"a": "t", "b": 1.50, "c": [1], "d": {"x": 1}, "e": null, "f": "", "g": true, "h": 12}',
            '{"a": "broken', None]
    df = spark.createDataFrame([(d,) for d in docs], "j string")
    fields = {k: k for k in "abcdefgh"} | {"z": "z"}
    rows = flatten_json(df, "j", fields).collect()
    assert tuple(rows[0]) == ("t", "1.50", None, None, None, None, "true", "12", None)
    assert all(v is None for v in rows[1]) and all(v is None for v in rows[2])


def test_dotted_and_nested_paths(spark):
    df = spark.createDataFrame([('{"segments.date": "2024-01-01", "metrics": {"spend": 3}}',)], "j string")
    r = flatten_json(df, "j", {"d": "segments.date", "s": ("metrics", "spend"), "n": "segments"}).first()
    assert tuple(r) == ("2024-01-01", "3", None)


def test_decimal_of_a_key_name_used_twice(spark):
    df = spark.createDataFrame([('{"x": {"spend": 1.50}, "spend": 2.50}',)], "j string")
    assert tuple(flatten_json(df, "j", {"outer": "spend", "inner": ("x", "spend")}).first()) == ("2.50", "1.50")


def test_top_per_group_null_order(spark):
    rows = [(1, None), (1, T(2024, 1, 2)), (2, T(2024, 1, 1)), (2, T(2024, 1, 3))]
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz")
    got = {r.k: r.t for r in latest_per_key(df, ["k"], "t").collect()}
    assert got == {1: None, 2: T(2024, 1, 3)}  # NULL ranks first when sorting newest first


def test_merge_is_null_safe_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    batch = spark.createDataFrame([(1, None, "a"), (2, "x", "b")], "k int, k2 string, v string")
    merge_upsert(table, batch, ["k", "k2"])
    again = merge_upsert(table, batch, ["k", "k2"])
    assert sorted(map(tuple, again.collect()), key=str) == sorted([(1, None, "a"), (2, "x", "b")], key=str)
    upd = spark.createDataFrame([(1, None, "c"), (3, None, "d")], "k int, k2 string, v string")
    out = merge_upsert(table, upd, ["k", "k2"])
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(1, None, "c"), (2, "x", "b"), (3, None, "d")], key=str)
    assert table.current_version() == 3


def test_merge_ordered_keeps_latest(spark):
    target = spark.createDataFrame([("a", T(2024, 1, 5), "new")], "k string, ts timestamp_ntz, v string")
    batch = spark.createDataFrame([("a", T(2024, 1, 1), "old"), ("b", T(2024, 1, 1), "b1")], "k string, ts timestamp_ntz, v string")
    out = merge_rows(target, batch, ["k"], keep="ordered", order_by=[F.col("ts").desc()])
    assert {r.k: r.v for r in out.collect()} == {"a": "new", "b": "b1"}


def test_failed_write_leaves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.publish(spark.createDataFrame([(1,)], "x int"))
    bad = spark.createDataFrame([(0,)], "x int").select((F.lit(1) / F.col("x")).cast("int").alias("x"))
    bad = bad.select(F.when(F.col("x").isNull(), F.raise_error(F.lit("boom"))).otherwise(F.col("x")).alias("x"))
    try:
        table.publish(bad)
    except Exception:
        pass
    assert [r.x for r in table.read().collect()] == [1]


def test_stitch_full_outer_never_matches_null_keys(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (2, None)], "lk int, lv string")
    right = spark.createDataFrame([(1, "x"), (None, "y"), (3, "z")], "rk int, rv string")
    out = stitch_full_outer(left, right, ["lk"], ["rk"])
    got = sorted(map(tuple, out.collect()), key=str)
    want = sorted([(1, "a", 1, "x"), (None, "b", None, None), (2, None, None, None),
                   (None, None, None, "y"), (None, None, 3, "z")], key=str)
    assert got == want


def test_connected_components_brute_force(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "c"), ("g", "h"), ("h", "g")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    # brute force: union-find on the driver for this tiny graph
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {n: find(n) for n in parent}


def test_connected_components_of_lone_and_null_ends(spark):
    df = spark.createDataFrame([("s", "s"), (None, "x"), ("b", "a"), ("a", None)], "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {"s": "s", None: None, "x": "x", "a": "a", "b": "a"}


def test_connected_components_shrink_every_round(spark, monkeypatch):
    """A long chain is solved by rounds that together hold a small multiple of its nodes."""
    sizes = []

    def counted(df, folder):
        kept = storage.stored(df, folder)
        sizes.append(kept.count())
        return kept
    monkeypatch.setattr(graph, "stored", counted)
    n = 400
    chain = spark.range(n - 1).select(F.format_string("%04d", "id").alias("src"), F.format_string("%04d", F.col("id") + 1).alias("dst"))
    got = connected_components(chain)
    assert got.count() == n and [r.component for r in got.select("component").distinct().collect()] == ["0000"]
    assert sum(sizes) < 10 * n


def test_ranking_sorts_each_column_once(spark):
    df = spark.createDataFrame([(1, "b", 2), (1, "a", 3), (1, "a", 2)], "k int, t string, u int")
    got = top_per_group(df, ["k"], [], ties=("k", "t"))
    assert [tuple(r) for r in got.collect()] == [(1, "a", 2)]
    plan = got._jdf.queryExecution().analyzed().toString()
    assert "struct(u, u#" in plan and "struct(k, k#" not in plan


def test_event_history_deals_rows_out_before_sorting(spark):
    columns = [f"if(id < 0, 'x', null) {c}" for c in mobile.FEED_KEYS]
    events = spark.range(3).selectExpr("if(id < 1, 'installs', 'inapps') feed", "date'2024-03-01' dt", *columns)
    history = mobile.event_history(events)
    assert history.count() == 2
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange") > plan.rindex("WindowGroupLimit")


def test_quality_checks(spark):
    df = spark.createDataFrame([("WEB",), ("web",), (None,), ("XNA",), ("XNA",)], "c string")
    assert {r.c: r.n_rows for r in accepted_values(df, "c", ["WEB"]).collect()} == {"web": 1, "XNA": 2}
    keys = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    assert sorted(map(tuple, key_check(keys, "k").collect()), key=str) == sorted([(1, 2, "duplicate"), (None, 1, "null")], key=str)
    as_of = T(2024, 4, 1)
    src = spark.createDataFrame([(T(2024, 3, 30, 1),), (T(2024, 3, 1),)], "t timestamp_ntz")
    old = spark.createDataFrame([(T(2024, 3, 29, 23),)], "t timestamp_ntz")
    res = {r.source: r.status for r in source_freshness([("a", src, F.col("t")), ("b", old, F.col("t"))], as_of).collect()}
    assert res == {"a": "pass", "b": "error"}
    log = spark.createDataFrame([("o", "pkg", "VALID", T(2024, 3, 27, 0, 0, 1))],
                                "owner string, object_name string, status string, last_ddl_time timestamp_ntz")
    assert change_gate(log, as_of, name="pkg").first().exit_code == 1
    assert change_gate(log, as_of, name="other").first().exit_code == 0


def test_agent_consult_uses_latest_visit_of_previous_24_hours(spark):
    from funnelkit.plans.crm import agent_consult
    # Made-up scorings, staff and landing visits for the test.
    sc = spark.createDataFrame([
        (1, T(2021, 6, 1, 10), "c1", "WEB", None),        # early: visit code decides
        (2, T(2021, 6, 1, 10), "c2", "WEB", None),        # early, visit 25 h before: no consult
        (3, T(2021, 8, 1, 10), "c3", "GMA", "DSK123"),    # late: partner prefix
        (4, T(2021, 8, 1, 10), "c4", "CAPP", "E77"),      # late: known employee
        (5, T(2021, 8, 1, 10), "c5", "WEB", "SYSAUTO"),   # late: system code
        (6, T(2021, 8, 1, 10), "c6", "TLS", "E77"),       # not an online source
    ], "skf_approval_process_head long, apl_bod0_dtm timestamp_ntz, id_cuid string, apl_bod0_trigger_source string, apl_bod0_sa_code string")
    staff = spark.createDataFrame([(10, "E77"), (11, "DSK123"), (12, "SYSAUTO")], "skp_employee long, code_employee string")
    visits = spark.createDataFrame([
        (T(2021, 5, 31, 12), "c1", "RNB9"), (T(2021, 6, 1, 9), "c1", "S1"),
        (T(2021, 5, 31, 9), "c2", "S2"),
    ], "visit_ts timestamp_ntz, id_cuid string, code_sa string")
    got = {r.skf_approval_process_head: (r.proc_f_onl_sa_consult, r.proc_onl_sa_code)
           for r in agent_consult(sc, staff, visits).collect()}
    assert got == {1: ("SA", "S1"), 2: (None, None), 3: ("DSK", "DSK123"), 4: ("SA", "E77"), 5: (None, None)}


DAY_SCHEMA = "k string, d date, v string"
D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def _kvs(df):
    return sorted(((r.k, r.d, r.v) for r in df.collect()), key=str)


def test_partitioned_merge_touches_only_batch_days(spark, tmp_path):
    from funnelkit.operators.upsert import PartitionedTable
    t = PartitionedTable(spark, str(tmp_path / "t"), "d")
    t.merge(spark.createDataFrame([("a", D1, "1"), ("b", D2, "1"), ("e", D2, "1"), ("n", None, "1")], DAY_SCHEMA), ["k", "d"])
    before_d1 = t.read().where(F.col("d") == D1).inputFiles()
    batch = spark.createDataFrame([("b", D2, "2"), ("c", D3, "1"), ("n", None, "2")], DAY_SCHEMA)
    t.merge(batch, ["k", "d"])
    t.merge(batch, ["k", "d"])
    t.merge(batch.limit(0), ["k", "d"])
    assert _kvs(t.read()) == sorted([("a", D1, "1"), ("b", D2, "2"), ("c", D3, "1"), ("e", D2, "1"), ("n", None, "2")], key=str)
    # the untouched day keeps its original files
    d1_files = [f for f in t.read().inputFiles() if "d=2024-01-01" in f]
    assert d1_files and set(d1_files) <= set(before_d1)


@pytest.mark.parametrize("stop_at", ["first write", "merged write", "switch"])
def test_partitioned_merge_stopped_anywhere_can_rerun(spark, tmp_path, monkeypatch, stop_at):
    from funnelkit.operators.upsert import PartitionedTable
    t = PartitionedTable(spark, str(tmp_path / "t"), "d")
    batch = spark.createDataFrame([("a", D1, "2"), ("c", D3, "1")], DAY_SCHEMA)
    before = []
    if stop_at != "first write":
        t.merge(spark.createDataFrame([("a", D1, "1"), ("b", D2, "1")], DAY_SCHEMA), ["k", "d"])
        before = _kvs(t.read())
    write, calls = t._write, []

    def stopped_write(rows):
        calls.append(write(rows))
        if len(calls) == (1 if stop_at == "first write" else 2):
            raise RuntimeError("stopped")
        return calls[-1]

    def stopped_switch(*_args, **_kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(*((t._days, "publish", stopped_switch) if stop_at == "switch" else (t, "_write", stopped_write)))
        with pytest.raises(RuntimeError, match="stopped"):
            t.merge(batch, ["k", "d"])
    # readers see the table as it was, and a rerun completes it
    assert (_kvs(t.read()) if t.exists() else []) == before
    t.merge(batch, ["k", "d"])
    assert _kvs(t.read()) == sorted([("a", D1, "2"), ("c", D3, "1")] + [r for r in before if r[0] == "b"], key=str)


def test_merge_replaces_all_rows_of_a_user(spark):
    schema = "user string, source string"
    stored = spark.createDataFrame([("u1", "ASO"), ("u2", "POS"), ("u2", "TLS")], schema)
    batch = spark.createDataFrame([("u1", "paid")], schema)
    got = merge_rows(stored, batch, ["user", "source"], replace=["user"])
    assert sorted(map(tuple, got.collect())) == [("u1", "paid"), ("u2", "POS"), ("u2", "TLS")]


def test_gate_watches_one_object_between_two_times(spark):
    schema = "owner string, object_name string, object_type string, status string, last_ddl_time timestamp_ntz"
    at = T(2024, 3, 30, 8)
    watched = {"owner": "o", "name": "pkg", "object_type": "PACKAGE"}
    for row, code in ((("o", "pkg", "PACKAGE", "VALID", at), 1), (("x", "pkg", "PACKAGE", "VALID", at), 0),
                      (("o", "pkg", "TABLE", "VALID", at), 0), (("o", "pkg", "PACKAGE", None, at), 0),
                      (("o", "pkg", "PACKAGE", "VALID", T(2024, 4, 1, 1)), 0), (("o", "pkg", "PACKAGE", "VALID", T(2024, 3, 26)), 0)):
        log = spark.createDataFrame([row, row], schema)
        assert tuple(change_gate(log, T(2024, 4, 1), **watched).first()) == (code, code), row


def test_left_join_spread_keeps_every_left_row(spark):
    from funnelkit.operators.joins import left_join_spread
    left = spark.createDataFrame([(1, "a", 1), (None, "b", 1), (2, "c", 0), (2, "d", 1), (None, "b", 1)],
                                 "k int, v string, ok int")
    right = spark.createDataFrame([(1, "x"), (2, "y"), (2, "z"), (None, "n")], "rk int, rv string")
    out = left_join_spread(left, right, [("k", "rk")], extra=left["ok"] == 1)
    got = sorted(((r.k, r.v, r.rv) for r in out.collect()), key=str)
    want = sorted([(1, "a", "x"), (None, "b", None), (None, "b", None), (2, "c", None), (2, "d", "y"), (2, "d", "z")], key=str)
    assert got == want


def test_affiliate_report_on_built_rows(spark):
    from funnelkit.plans.affiliate import affiliate_report
    # Made-up partner-funnel and lead rows for the test.
    pf = spark.createDataFrame([
        ("c1", T(2024, 3, 5, 10), 1, T(2024, 3, 9), "NOVA"),
        ("c2", T(2024, 3, 6, 11), 0, None, "NOVA"),
        ("c3", T(2024, 3, 7, 12), 1, None, "ORBIT"),     # other partner
        ("c4", T(2022, 12, 31, 9), 1, None, "NOVA"),     # before the report start
        ("c1", T(2024, 3, 6, 9), None, None, "NOVA"),    # no lead that day
    ], "cuid string, date_scoring timestamp_ntz, flag_scoring_approved_bnpl int, date_signed timestamp_ntz, partner string")
    leads = spark.createDataFrame([
        (dt.date(2024, 3, 5), "c1", "HAPP", "GMA", "affnet_int", "t1", "u1", "k1"),
        (dt.date(2024, 3, 6), "c2", "Web", "AC", None, None, None, "k2"),
        (dt.date(2024, 3, 7), "c3", "Web", "AC", None, None, None, "k3"),
        (dt.date(2022, 12, 31), "c4", "Web", "AC", None, None, None, "k4"),
    ], "lead_date date, cuid string, platform string, utm_source string, media_source string, utm_term string, "
       "utm_content string, clickid string")
    got = sorted(map(tuple, affiliate_report(pf, leads).collect()), key=str)
    assert got == sorted([
        (dt.date(2024, 3, 5), "HAPP", "affnet_int", "t1", "u1", "k1", 1, 1, 1),
        (dt.date(2024, 3, 6), "Web", "AC", None, None, "k2", 1, 0, 0),
    ], key=str)


def test_first_login_attribution_rules(spark):
    from funnelkit.plans.mobile import first_login_attribution
    # Made-up logins, app events and application spans for the test.
    logins = spark.createDataFrame([
        (dt.date(2024, 3, 1), "c1", "GMA", "u1", "new", "none"),
        (dt.date(2024, 3, 5), "c1", "GMA", "u1", "new", "none"),   # later login of u1
        (dt.date(2024, 3, 2), "c2", "GMA", "u2", "old", "active"),
        (dt.date(2024, 3, 3), "c3", "GMA", "u3", "old", "active"),
        (dt.date(2024, 3, 4), "c4", "GMA", "u4", "new", "none"),
        (dt.date(2023, 6, 1), "c2", "CAPP", None, "old", "active"),
    ], "login_date date, cuid string, app string, sourceid string, customer_type string, contract_status string")
    ev_schema = ("customer_user_id string, event_name string, media_source string, af_prt string, event_time timestamp_ntz, "
                 "appsflyer_id string, campaign string, af_adset string, af_ad string, af_sub1 string, platform string")
    events = spark.createDataFrame([
        ("u1", "DAS001", "ios_src", None, T(2024, 3, 1, 8), "d1i", "c", "s", "a", None, "ios"),
        ("u1", "DAS001", "and_src", None, T(2024, 3, 1, 9), "d1a", "c", "s", "a", None, "android"),
        ("u2", "DAS001", "organic", None, T(2024, 3, 2, 8), "d2", None, None, None, None, "android"),
        ("u3", "DAS001", "XNA", "agency", T(2024, 3, 3, 8), "d3", None, None, None, None, "ios"),
    ], ev_schema)
    spans = spark.createDataFrame([
        ("c2", dt.date(2024, 3, 1), dt.date(2024, 3, 10), "SA"),
        ("c4", dt.date(2024, 3, 1), dt.date(2024, 3, 10), "SA"),
        ("c4", dt.date(2024, 3, 2), dt.date(2024, 3, 9), "TLS"),
    ], "key_id_cuid string, date_bod01 date, date_sign date, proc_bod01_channel string")
    out = first_login_attribution(logins, events, spans)
    got = sorted(((r.sourceid, r.login_date, r.media_source, r.appsflyer_id, r.capp_to_gma) for r in out.collect()), key=str)
    assert got == sorted([
        ("u1", dt.date(2024, 3, 1), "and_src", "d1a", 0),   # android preferred over an earlier ios event
        ("u2", dt.date(2024, 3, 2), "POS", None, 1),        # organic only: SA span gives POS; legacy login flagged
        ("u3", dt.date(2024, 3, 3), "agency", "d3", 0),     # unknown source falls back to the agency
        ("u4", dt.date(2024, 3, 4), "POS", None, 0),        # both SA and TLS spans: two rows
        ("u4", dt.date(2024, 3, 4), "TLS", None, 0),
    ], key=str)
    assert out.count() == out.select("first_login_key", "sourceid").distinct().count()


def test_install_attribution_rules(spark):
    from funnelkit.plans.mobile import install_attribution
    # Made-up install events and first logins for the test.
    schema = ("appsflyer_id string, event_name string, event_time timestamp_ntz, install_time timestamp_ntz, "
              "media_source string, af_prt string, campaign string, platform string")
    events = spark.createDataFrame([
        ("d1", "install", T(2024, 3, 1, 8), T(2024, 3, 1, 8), "organic", None, "XNA", "android"),
        ("d1", "install", T(2024, 3, 1, 9), T(2024, 3, 1, 9), "organic", None, "XNA", "android"),  # newer same day
        ("d2", "install", T(2024, 3, 2, 8), T(2024, 3, 2, 8), "XNA", "agency", "camp", "ios"),
        ("d3", "install", T(2024, 3, 3, 8), T(2024, 3, 3, 8), "organic", None, None, "ios"),
        ("d1", "install", T(2024, 3, 7, 8), T(2024, 3, 7, 8), "src7", None, "c7", "android"),     # reinstall
    ], schema)
    first = spark.createDataFrame([
        ("d1", dt.date(2024, 3, 2), "login_src", "login_camp", "new", "none", 1, "c1"),
        ("d1", dt.date(2024, 3, 5), "later_src", "later_camp", "new", "none", 0, "c2"),           # second user, later
    ], "appsflyer_id string, login_date date, media_source string, campaign string, customer_type string, contract_status string, "
       "capp_to_gma int, cuid string")
    got = sorted(((r.appsflyer_id, r.install_date, r.media_source, r.campaign, r.has_logged_in)
                  for r in install_attribution(events, first).collect()), key=str)
    assert got == sorted([
        ("d1", dt.date(2024, 3, 1), "login_src", "login_camp", 1),   # organic install takes the login's source
        ("d1", dt.date(2024, 3, 7), "src7", "c7", 1),
        ("d2", dt.date(2024, 3, 2), "agency", "camp", 0),            # unknown source falls back to the agency
        ("d3", dt.date(2024, 3, 3), None, None, 0),                  # organic without a login ends up NULL
    ], key=str)


def test_lower_funnel_labels(spark):
    from funnelkit.plans.funnel import lower_funnel
    cols = ("funnel_key string, date_bod0 date, date_bod01_bod02 date, date_bod01 date, date_bod02 date, date_sign date, "
            "date_cancel date, onl_bod0_offer_type string, proc_bod0_channel string, proc_bod01_channel string, "
            "proc_bod02_channel string, proc_sign_channel string, prod_code_gr string, onl_bod0_f_approved int, "
            "apl_f_bod1_base int, apl_f_bod1_approve int, apl_f_bod2_base int, apl_f_bod2_approve int, "
            "fin_final_volume decimal(18,2), cli_f_new_existent_bod0 string, key_id_cuid string, onl_bod0_key long, "
            "key_bsl_contract_number string, onl_offer_id string, proc_onl_sa_code string")
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)

    def row(key, offer, ch, ch1, code, prod_gr=None, bod0=d1):
        return (key, bod0, d2, d2, None, None, None, offer, ch, ch1, None, None, prod_gr, 1, None, None, None, None,
                None, "New", "c", 1, None, None, code)
    df = spark.createDataFrame([
        row("k1", "ACL", "Web", None, None),
        row("k2", "CCX", "Web CC", None, "SYSWEB"),
        row("k3", "ACLX", "Mobile App", None, None),
        row("k4", "CLX", "GMA", None, None),
        row("k5", "CC_SC", "Auto", "GMA", None),
        row("k6", "BNPL", "BNPL", None, None),
        row("k7", "ACL", "Web", None, "SA001"),
        row("k8", "TW", "Web", None, None),                       # not a marketed product: dropped
        row("k9", None, None, "Web", None, prod_gr="CCX", bod0=None),  # application only: day falls back
    ], cols)
    got = {r.funnel_key: (r.platform_onl_sale, r.product_type, r.f_ini_onl_sale, r.date_gma_first_touchpoint, r.date_bod0)
           for r in lower_funnel(df).collect()}
    assert got == {
        "k1": ("Web", "Cashloan", 1, None, d1),
        "k2": ("Web", "Card", 0, None, d1),
        "k3": ("CAPP", "Cashloan", 1, None, d1),
        "k4": ("HAPP", "Cashloan", 1, d1, d1),
        "k5": ("HAPP", "Card", 1, d2, d1),
        "k6": ("Others", "Pay Later", 1, None, d1),
        "k7": ("Others", "Cashloan", 0, None, d1),
        "k9": ("Others", None, 0, None, d2),
    }


def _files(folder):
    return {p: p.stat().st_mtime_ns for p in folder.rglob("*.parquet") if "rows" in p.parts}


def test_merge_rewrites_only_the_buckets_of_its_keys(spark, tmp_path):
    from funnelkit.operators.upsert import BucketedTable
    table = BucketedTable(spark, str(tmp_path / "t"), ["a", "b"], buckets=8)
    first = [(i, None if i % 5 == 0 else str(i), i) for i in range(200)]
    table.upsert(spark.createDataFrame(first, "a long, b string, v long"))
    before, listed = _files(tmp_path), table._current()
    batch = spark.createDataFrame([(5, None, -1), (5, None, -2), (500, "x", 7)], "a long, b string, v long")
    got = table.upsert(batch, order_by=[F.col("v").desc()])
    want = {(a, b): v for a, b, v in first} | {(5, None): -1, (500, "x"): 7}
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(((a, b, v) for (a, b), v in want.items()), key=str)
    after = _files(tmp_path)
    assert all(after[p] == t for p, t in before.items())  # no file is touched
    assert sum(listed[b] != w for b, w in table._current().items()) <= 2  # and at most two buckets have new ones
    # The number of buckets is the table's own, whatever a later caller asks for.
    assert BucketedTable(spark, str(tmp_path / "t"), ["a", "b"], buckets=3).buckets == 8


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_local_date_turns_at_local_midnight(spark, zone):
    from funnelkit.functions.columns import local_date, local_time
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        instants = spark.sql("SELECT TIMESTAMP '2024-03-31 16:59:59.999Z' AS t UNION ALL SELECT TIMESTAMP '2024-03-31 17:00:00Z'")
        days = instants.select(local_date("t", "Asia/Ho_Chi_Minh"), local_date("t", "Asia/Ho_Chi_Minh", -5)).collect()
        assert sorted(map(tuple, days)) == [(dt.date(2024, 3, 31), dt.date(2024, 3, 26)), (dt.date(2024, 4, 1), dt.date(2024, 3, 27))]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    utc = dt.datetime(2024, 3, 31, 17, tzinfo=dt.timezone.utc)
    assert local_time(utc, "Asia/Ho_Chi_Minh") == local_time(utc.replace(tzinfo=None), "Asia/Ho_Chi_Minh") == dt.datetime(2024, 4, 1)
    assert local_time(utc - dt.timedelta(seconds=1), "Asia/Ho_Chi_Minh").date() == dt.date(2024, 3, 31)


def test_only_checked_batches_reach_readers(spark, tmp_path):
    from funnelkit.operators.publish import CheckedTable
    table = CheckedTable(spark, str(tmp_path / "t"), "k", "day", "v")
    rows = lambda *r: spark.createDataFrame(r, "day int, k int, v int").withColumn("v", F.col("v").cast("decimal(18,2)"))
    report = lambda df: sorted(tuple(r) for r in df.collect())
    first = report(table.add(rows((1, 1, 10), (1, 2, None), (2, 1, 5), (2, 1, 5), (3, 1, 7), (3, 4, 1))))
    assert first == [(1, 2, 0, 1, 2, 10), (2, 2, 1, 0, 2, 10), (3, 2, 0, 1, 3, 8)]
    assert report(table.read()) == [(1, 2, None), (3, 1, 7), (3, 4, 1)]
    # Batches are decided once: neither the published nor the failed one is looked at again.
    again = report(table.add(rows((1, 9, 1), (2, 9, 1), (4, 2, 3))))
    assert again == [*first, (4, 1, 0, 1, 3, 11)] and report(table.quarantined()) == [(2, 1, 5), (2, 1, 5)]
    # A run that stops before the switch leaves readers the old table, and its decisions don't count.
    table.published.publish, kept = None, report(table.read())
    with pytest.raises(TypeError):
        table.add(rows((5, 7, 1)))
    same = CheckedTable(spark, str(tmp_path / "t"), "k", "day", "v")
    assert report(same.read()) == kept and report(same.decisions()) == again
    assert report(same.add(rows((5, 7, 1)))) == [*again, (5, 1, 0, 1, 4, 12)]
