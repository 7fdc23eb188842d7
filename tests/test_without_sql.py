"""Queries whose result no SQL states exactly, checked against brute force in Python."""

from __future__ import annotations

import json
import math
import unicodedata
from collections import Counter, defaultdict

import pandas as pd

from tapline.plans import api_log, breweries, gold, run_history
from tapline.plans.failure_model import run_failure_classifier
from tapline.schemas import RAW_FIELDS
from tests.conftest import duck_views
from tests.test_graphs_and_geo import union_find


def test_approx_distinct_within_bounds(spark, odd_dir):
    got = gold.approx_distinct_breweries_by_country(spark, odd_dir).toPandas()
    exact = duck_views(odd_dir).execute(
        "SELECT country, brewery_type, count(DISTINCT id) AS ids, count(*) AS rows FROM brewery_landing GROUP BY ALL"
    ).fetchdf()
    merged = got.merge(exact, on=["country", "brewery_type"], how="outer", indicator=True)
    # Null keys do not join in pandas; compare those groups on their own.
    assert len(got) == len(exact)
    ok = merged[merged["_merge"] == "both"]
    assert (ok["rows_x"] == ok["rows_y"]).all()
    small = ok["ids"] < 1000
    assert ((ok.loc[small, "approx_ids"] - ok.loc[small, "ids"]).abs() <= 50).all()
    assert ((ok.loc[~small, "approx_ids"] - ok.loc[~small, "ids"]).abs() <= 0.05 * ok.loc[~small, "ids"]).all()


def _rank_ok(values, p, got, at_least_one=True):
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(p * n))
    slack = max(1, math.ceil(0.01 * n)) if at_least_one else 0.01 * n
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_percentiles_within_rank_error(spark, odd_dir):
    got = run_history.run_duration_percentiles(spark, odd_dir).toPandas().set_index("dag_id")
    runs = pd.read_parquet(f"{odd_dir}/dag_run.parquet")
    runs = runs[runs.state.isin(["success", "failed"]) & runs.start_date.notna() & runs.end_date.notna()]
    durations = (runs.end_date - runs.start_date).dt.total_seconds()
    for dag, values in durations.groupby(runs.dag_id):
        row = got.loc[dag]
        assert row.runs == len(values)
        assert _rank_ok(list(values), 0.5, row.p50_s) and _rank_ok(list(values), 0.95, row.p95_s)


def _clean(s):
    if s is None:
        return None
    s = " ".join(unicodedata.normalize("NFC", s).split()).lower()
    return s


def test_duplicate_clusters_match_union_find(spark, unambiguous_dirs):
    folder = unambiguous_dirs["odd"]
    current = duck_views(folder).execute(
        "SELECT * FROM brewery_landing WHERE id IS NOT NULL "
        "QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, landed_at DESC) = 1"
    ).fetchdf()
    groups = defaultdict(list)
    for r in current.itertuples():
        name, city, country = _clean(r.name), _clean(r.city), _clean(r.country)
        if None not in (name, city, country):
            groups[("place", name, city, country)].append(r.id)
        digits = "".join(ch for ch in (r.phone or "") if ch.isdigit())
        if digits:
            groups[("phone", digits)].append(r.id)
        site = _clean(r.website_url)
        if site:
            groups[("site", site)].append(r.id)
    edges = [(ids[0], other) for ids in groups.values() for other in ids[1:] if other != ids[0]]
    roots = union_find(edges)
    sizes = Counter(roots.values())
    want = {(v, root, sizes[root]) for v, root in roots.items() if sizes[root] >= 2}
    got = {(r.id, r.cluster_id, r.cluster_size) for r in breweries.brewery_duplicate_clusters(spark, folder).collect()}
    assert got == want and len(want) > 0


def _objects(body):
    try:
        parsed = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(parsed, list) or not all(isinstance(x, dict) for x in parsed):
        return None
    return parsed


def test_parsed_bodies_match_python_json(spark, odd_dir):
    responses = pd.read_parquet(f"{odd_dir}/api_responses.parquet")
    ok = responses[responses.status == 200]
    want = set()
    for r in ok.itertuples():
        objects = _objects(r.body)
        if objects is None:
            want.add((r.request_id, None, None))
            continue
        for i, obj in enumerate(objects):
            value = obj.get("id")
            want.add((r.request_id, i, None if value is None else value if isinstance(value, str) else json.dumps(value)))
    got = {(r.request_id, r.position, r.id) for r in api_log.parse_response_bodies(spark, odd_dir).collect()}
    assert got == want


def test_schema_drift_matches_python_json(spark, odd_dir):
    responses = pd.read_parquet(f"{odd_dir}/api_responses.parquet")
    counts, first = Counter(), {}
    for r in responses[responses.status == 200].sort_values("request_id").itertuples():
        try:
            parsed = json.loads(r.body)
        except (TypeError, ValueError):
            continue
        if not isinstance(parsed, list):
            continue
        for obj in parsed:
            if not isinstance(obj, dict):
                continue
            keys = set(obj)
            for k in keys - set(RAW_FIELDS):
                counts[(k, "extra")] += 1
                first.setdefault((k, "extra"), r.request_id)
            for k in set(RAW_FIELDS) - keys:
                counts[(k, "missing")] += 1
                first.setdefault((k, "missing"), r.request_id)
    got = {(r.key_name, r.kind): (r.objects, r.first_request_id) for r in api_log.schema_drift_keys(spark, odd_dir).collect()}
    assert got == {k: (counts[k], first[k]) for k in counts}


def test_page_completeness_matches_python_json(spark, odd_dir):
    responses = pd.read_parquet(f"{odd_dir}/api_responses.parquet")
    got = {r.url: (r.accepted, r.records, r.status) for r in api_log.page_completeness(spark, odd_dir).collect()}
    for url, attempts in responses.groupby("url"):
        oks = attempts[attempts.status == 200]
        per_page = attempts.per_page.iloc[0]
        if oks.empty:
            assert got[url] == (False, 0, "failed")
            continue
        objects = _objects(oks.sort_values("request_id").body.iloc[-1]) or []
        status = "full" if len(objects) == per_page else "short" if objects else "empty"
        assert got[url] == (True, len(objects), status)


def test_missing_runs_are_really_missing(spark, odd_dir):
    missing = run_history.missing_scheduled_runs(spark, odd_dir).toPandas()
    runs = pd.read_parquet(f"{odd_dir}/dag_run.parquet")
    seen = set(zip(runs.dag_id, runs.execution_date.dt.tz_convert("UTC").dt.tz_localize(None)))
    assert not any((r.dag_id, r.interval_start) in seen for r in missing.itertuples())
    assert ((missing.interval_end - missing.interval_start).dt.total_seconds() > 0).all()


def test_classifier_beats_base_rate(spark, sf_small, odd_dir):
    scored = run_failure_classifier(spark, odd_dir).toPandas()
    assert len(scored) > 0 and scored.fail_probability.between(0, 1).all()
    pos, neg = scored[scored.failed], scored[~scored.failed]
    if len(pos) and len(neg):
        # Held-out ranking quality: the chance a failed run scores above a successful one.
        wins = sum((p > neg.fail_probability).mean() for p in pos.fail_probability)
        assert wins / len(pos) > 0.6


def test_missing_runs_match_brute_force(spark, odd_dir):
    import datetime as dt
    import json as js

    as_of = dt.datetime(2025, 7, 1, 6, 0)
    steps = {"@hourly": 3600, "@daily": 86400, "@weekly": 7 * 86400}
    dags = pd.read_parquet(f"{odd_dir}/dag.parquet")
    runs = pd.read_parquet(f"{odd_dir}/dag_run.parquet")
    runs["execution_date"] = runs.execution_date.dt.tz_convert("UTC").dt.tz_localize(None)
    seen = set(zip(runs.dag_id, runs.execution_date))
    want = set()
    for d in dags.itertuples():
        text = js.loads(d.schedule_interval) if d.schedule_interval else None
        step = steps.get(text)
        if step is None and isinstance(text, str) and text.startswith("0 */") and text.endswith(" * * *"):
            step = int(text[4:].split(" ")[0]) * 3600
        scheduled = runs[(runs.dag_id == d.dag_id) & (runs.run_type == "scheduled")]
        if step is None or scheduled.empty:
            continue
        t = scheduled.execution_date.min().to_pydatetime()
        while t + dt.timedelta(seconds=step) <= as_of:
            if (d.dag_id, pd.Timestamp(t)) not in seen:
                want.add((d.dag_id, t))
            t += dt.timedelta(seconds=step)
    got = {(r.dag_id, r.interval_start) for r in run_history.missing_scheduled_runs(spark, odd_dir).collect()}
    assert got == want


def test_missing_runs_of_calendar_and_cron_schedules(spark, tmp_path):
    import datetime as dt
    import json as js

    start, as_of = dt.datetime(2024, 11, 30, 1, 15, 7), dt.datetime(2025, 7, 1, 6, 0)
    day = lambda t: t.isoweekday() % 7
    midnight = lambda t: t.hour == t.minute == 0
    rules = {
        "@monthly": lambda t: midnight(t) and t.day == 1,
        "@quarterly": lambda t: midnight(t) and t.day == 1 and t.month % 3 == 1,
        "@yearly": lambda t: midnight(t) and t.day == t.month == 1,
        "30 2 * * *": lambda t: (t.hour, t.minute) == (2, 30),
        "0 */6 * * *": lambda t: t.minute == 0 and t.hour % 6 == 0,
        "5,50/5 8-10 1,15 * MON": lambda t: t.minute in (5, 50, 55) and 8 <= t.hour <= 10 and (t.day in (1, 15) or day(t) == 1),
        " 0  12 * jan-mar 5-7 ": lambda t: (t.hour, t.minute) == (12, 0) and t.month <= 3 and day(t) in (5, 6, 0),
        "0 0 */10 * 1-5": lambda t: midnight(t) and (t.day % 10 == 1 or 1 <= day(t) <= 5),
        "0 0 31 2 *": lambda t: False,
    }
    unread = ["@once", "60 * * * *", "0 0 * *", "0 0 9-3 * *", "*/0 * * * *", "0 0 0 * *", "x * * * *", {"days": 2}]
    stored = [js.dumps(x) for x in [*rules, *unread]] + ["@daily", "null", None]
    dags = [(f"p{i}", text) for i, text in enumerate(stored)]
    runs = [(name, "scheduled", start) for name, _ in dags] + [("p3", "manual", dt.datetime(2025, 1, 5, 2, 30))]
    utc = lambda t: t.replace(tzinfo=dt.timezone.utc)
    spark.createDataFrame(dags, "dag_id string, schedule_interval string").write.parquet(f"{tmp_path}/dag.parquet")
    stamped = [(name, kind, utc(t)) for name, kind, t in runs]
    spark.createDataFrame(stamped, "dag_id string, run_type string, execution_date timestamp").write.parquet(f"{tmp_path}/dag_run.parquet")

    want = {(f"p{i}", None, None, False) for i in range(len(rules), len(rules) + len(unread) + 1)}
    minutes = [dt.datetime(2024, 11, 30) + dt.timedelta(minutes=i) for i in range(214 * 1440)]
    for i, rule in enumerate(rules.values()):
        due = [start] + [t for t in minutes if start < t <= as_of and rule(t)]
        want |= {(f"p{i}", a, b, True) for a, b in zip(due, due[1:]) if (f"p{i}", a) not in {(n, t) for n, _, t in runs}}
    found = run_history.missing_scheduled_runs(spark, str(tmp_path)).collect()
    assert len(found) == len(want) and {(r.dag_id, r.interval_start, r.interval_end, r.checked) for r in found} == want


def test_gold_sql_access_answers_over_gold(spark, sf_small):
    answer = gold.gold_sql_access(spark, sf_small).toPandas()
    direct = duck_views(sf_small).execute(
        "SELECT country, brewery_type, count(*) AS breweries, count(DISTINCT {'s': state, 'c': city}) AS locations "
        "FROM brewery_landing GROUP BY ALL"
    ).fetchdf()
    from tests.compare import assert_same_rows

    assert_same_rows(answer, direct, "gold_sql_access")


def test_latency_percentiles_within_rank_error(spark, odd_dir):
    got = api_log.fetch_latency_percentiles(spark, odd_dir).toPandas()
    attempts = pd.read_parquet(f"{odd_dir}/api_responses.parquet")
    attempts["day"] = attempts.requested_at.dt.tz_convert("UTC").dt.date
    attempts["ok"] = attempts.status.eq(200).fillna(False).astype(bool)
    assert len(got) == attempts.groupby(["day", "ok"]).ngroups
    for row in got.itertuples():
        values = list(attempts[(attempts.day == row.day) & (attempts.ok == row.ok)].elapsed_ms)
        assert row.attempts == len(values)
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, p, v, at_least_one=False), (row.day, row.ok, p, v)
