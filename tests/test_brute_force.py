"""Feed jobs against plain-Python statements of their rules."""

import math
import pytest

from fareflow.plans import feed_jobs, stream_jobs
from fareflow.workspace import table_path
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def feed_rows(spark, data_dir):
    return spark.read.parquet(table_path(data_dir, "ride_feed")).collect()


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def test_decode_matches_python_json(spark, data_dir, feed_rows):
    got = {r["line_id"]: r for r in feed_jobs.decode_feed_lines(spark, data_dir).collect()}
    assert len(got) == len(feed_rows)
    for line in feed_rows:
        fields, ok = brute.decode(line["value"])
        row = got[line["line_id"]]
        assert row["parse_ok"] == ok, line["value"]
        for name, expected in fields.items():
            assert same(row[name], expected), (name, line["value"], row[name], expected)


def test_rejects_match_python_rules(spark, data_dir, feed_rows):
    got = {r["line_id"]: r["reason"] for r in feed_jobs.feed_line_rejects(spark, data_dir).collect()}
    expected = {r["line_id"]: brute.reject_reason(r["value"]) for r in feed_rows}
    assert got == {k: v for k, v in expected.items() if v is not None}


def _lines(feed_rows):
    out = []
    for r in feed_rows:
        fields, _ = brute.decode(r["value"])
        out.append((r["line_id"], r["batch_id"], brute.event_time(fields["timestamp"]), fields["fare_amount"]))
    return out


def test_trend_stream_matches_batch_by_batch_simulation(spark, data_dir, feed_rows):
    emitted, dropped = brute.simulate_windows(_lines(feed_rows))
    got = {
        int(r["window_start"].timestamp()): r["avg_fare"]
        for r in stream_jobs.closed_window_avg_stream(spark, data_dir).collect()
    }
    assert set(got) == set(emitted)
    for start, (avg, _, _) in emitted.items():
        if avg is None:
            assert got[start] is None
        else:
            assert same(got[start], avg) or math.isclose(got[start], avg, rel_tol=1e-9)


def test_late_rides_match_simulation(spark, data_dir, feed_rows):
    _, dropped = brute.simulate_windows(_lines(feed_rows))
    got = {r["line_id"]: r["dropped_windows"] for r in stream_jobs.late_ride_report(spark, data_dir).collect()}
    assert got == {k: v[0] for k, v in dropped.items()}


def test_emission_batches_match_simulation(spark, data_dir, feed_rows):
    emitted, _ = brute.simulate_windows(_lines(feed_rows))
    got = stream_jobs.window_emission_batches(spark, data_dir).collect()
    as_epoch = {int(r["window_start"].timestamp()): (r["emitted_batch_id"], r["rides_counted"]) for r in got}
    assert as_epoch == {s: (b, rides) for s, (_, rides, b) in emitted.items()}


def _keyed(feed_rows):
    return [(lid, b, t, None, fare, True) for lid, b, t, fare in _lines(feed_rows)]


def _epoch(ts):
    return int(ts.timestamp())


def _check_means(got, emitted):
    assert set(got) == set(emitted)
    for k, (values, _) in emitted.items():
        expected = brute.mean(values)
        if expected is None:
            assert got[k] is None
        else:
            assert same(got[k], expected) or math.isclose(got[k], expected, rel_tol=1e-9)


def test_tumbling_stream_matches_simulation(spark, data_dir, feed_rows):
    emitted, _ = brute.simulate(_keyed(feed_rows), size=300, slide=300)
    rows = stream_jobs.tumbling_avg_stream(spark, data_dir).collect()
    _check_means({(None, _epoch(r["window_start"])): r["avg_fare"] for r in rows}, emitted)
    assert {(None, _epoch(r["window_start"])): r["n_rides"] for r in rows} == {
        k: len(v) for k, (v, _) in emitted.items()
    }


def test_restart_matches_simulation_with_an_empty_batch(spark, data_dir, feed_rows):
    emitted, _ = brute.simulate(_keyed(feed_rows), empty_after=stream_jobs.RESTART_BATCH)
    rows = stream_jobs.fare_trend_stream_restart(spark, data_dir).collect()
    _check_means({(None, _epoch(r["window_start"])): r["avg_fare"] for r in rows}, emitted)


def test_watermark_progress_matches_simulation(spark, data_dir, feed_rows):
    _, steps = brute.simulate(_keyed(feed_rows))
    got = sorted(
        (r["batch_id"], r["max_event_time"] and _epoch(r["max_event_time"]), r["watermark"] and _epoch(r["watermark"]), r["windows_emitted"])
        for r in stream_jobs.watermark_progress(spark, data_dir).collect()
    )
    expected = [(b, m and _epoch(m), w and _epoch(w), n) for b, m, w, n in steps]
    assert got == expected


def test_driver_windows_match_simulation(spark, data_dir, feed_rows):
    from fareflow.plans.context import Inputs
    from fareflow.plans.model_jobs import fare_model_in_effect

    model = fare_model_in_effect(Inputs(spark, data_dir, "brute"))
    (b,), a = model.coefficients, model.intercept
    lines = []
    for r in feed_rows:
        fields, _ = brute.decode(r["value"])
        d, fare, driver = fields["distance_km"], fields["fare_amount"], fields["driver_id"]
        dev = abs(fare - (a + b * d)) if brute.usable(d) and fare is not None else None
        used = driver is not None and dev is not None and not math.isnan(dev)
        lines.append((r["line_id"], r["batch_id"], brute.event_time(fields["timestamp"]), driver, dev, used))
    emitted, _ = brute.simulate(lines, size=300, slide=300)
    rows = stream_jobs.driver_deviation_stream(spark, data_dir).collect()
    got = {(r["driver_id"], _epoch(r["window_start"])): r for r in rows}
    assert set(got) == set(emitted)
    for k, (values, _) in emitted.items():
        assert got[k]["rides"] == len(values)
        assert math.isclose(got[k]["max_deviation"], max(values), rel_tol=1e-12)
        assert math.isclose(got[k]["mean_deviation"], sum(values) / len(values), rel_tol=1e-9)


def test_batch_quality_matches_python_counts(spark, data_dir, feed_rows):
    expected = {}
    first_of_value = {}
    for r in sorted(feed_rows, key=lambda r: r["line_id"]):
        fields, ok = brute.decode(r["value"])
        reason = brute.reject_reason(r["value"])
        t = brute.event_time(fields["timestamp"])
        late = reason is None and r["received_at"].timestamp() - t.timestamp() > 60
        repeated = r["value"] in first_of_value
        first_of_value.setdefault(r["value"], r["line_id"])
        e = expected.setdefault(r["batch_id"], [0, 0, 0, 0, 0, 0])
        for i, flag in enumerate([True, ok, reason is None, ok and fields["fare_amount"] is None, repeated, late]):
            e[i] += int(bool(flag))
    got = {
        r["batch_id"]: [r["lines"], r["parsed"], r["accepted"], r["null_fare"], r["repeated"], r["late"]]
        for r in feed_jobs.feed_batch_quality(spark, data_dir).collect()
    }
    assert got == expected
