"""Plain-Python statements of the feed rules, for brute-force comparison."""

import json
import math
import re
from datetime import datetime, timedelta, timezone

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
TIME = re.compile(
    r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?"
)
BLANKS = " \t\n\x0b\x0c\r"


class Raw:
    """A JSON number with the text it was written as."""

    def __init__(self, text, integer):
        self.text, self.integer = text, integer


def decode(value):
    """The five ride fields and parse_ok of one feed line."""
    fields = dict.fromkeys(["trip_id", "driver_id", "distance_km", "fare_amount", "timestamp"])
    try:
        obj = json.loads(
            value,
            parse_int=lambda s: Raw(s, True),
            parse_float=lambda s: Raw(s, False),
            parse_constant=lambda s: float(s),
        )
    except (ValueError, TypeError):
        return fields, False
    if not isinstance(obj, dict):
        return fields, False
    for name in ("trip_id", "timestamp"):
        v = obj.get(name)
        fields[name] = v if isinstance(v, str) else (v.text if isinstance(v, Raw) else None)
    v = obj.get("driver_id")
    if isinstance(v, Raw) and v.integer and -(2**31) <= int(v.text) < 2**31:
        fields["driver_id"] = int(v.text)
    for name in ("distance_km", "fare_amount"):
        v = obj.get(name)
        fields[name] = float(v.text) if isinstance(v, Raw) else (v if isinstance(v, float) else None)
    return fields, True


def event_time(text):
    """UTC event time of a time text, or None."""
    if text is None:
        return None
    m = TIME.fullmatch(text.strip(BLANKS))
    if not m:
        return None
    date, hm, sec, zone = m.groups()
    try:
        base = datetime.fromisoformat(f"{date}T{hm or '00:00'}")
    except ValueError:
        return None
    if sec:
        whole, _, fraction = sec[1:].partition(".")
        if int(whole) >= 60:
            return None
        base += timedelta(seconds=int(whole), microseconds=int(fraction[:6].ljust(6, "0")) if fraction else 0)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        base -= sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base.replace(tzinfo=timezone.utc)


def usable(x):
    return x is not None and not math.isnan(x)


def reject_reason(value):
    fields, ok = decode(value)
    if not ok:
        return "not_json_object"
    if fields["trip_id"] is None:
        return "no_trip_id"
    if event_time(fields["timestamp"]) is None:
        return "bad_time"
    if not usable(fields["distance_km"]):
        return "bad_distance"
    if not usable(fields["fare_amount"]):
        return "bad_fare"
    return None


def simulate_windows(lines, size=300, slide=60, delay=60):
    """Micro-batch rules, one batch at a time: returns emitted windows and late drops.

    ``lines``: (line_id, batch_id, event_time or None, fare or None).
    """
    batches = sorted({b for _, b, _, _ in lines})
    by_batch = {b: [row for row in lines if row[1] == b] for b in batches}
    seq = batches + [batches[-1] + 1]
    state, emitted, dropped = {}, {}, {}
    seen_max, prev_mark = None, None
    for k, b in enumerate(seq):
        mark = None if seen_max is None else seen_max - timedelta(seconds=delay)
        late = prev_mark if k > 0 else None
        for line_id, _, t, fare in by_batch.get(b, []):
            if t is None:
                continue
            epoch = int(t.timestamp())
            last = epoch - epoch % slide
            for start in range(last - size + slide, last + 1, slide):
                end = datetime.fromtimestamp(start + size, timezone.utc)
                if late is not None and end <= late:
                    dropped.setdefault(line_id, [0, late])[0] += 1
                    continue
                acc = state.setdefault(start, [0.0, 0, 0, False])
                if fare is not None:
                    if math.isnan(fare):
                        acc[3] = True
                    else:
                        acc[0] += fare
                    acc[1] += 1
                acc[2] += 1
        for start in sorted(state):
            end = datetime.fromtimestamp(start + size, timezone.utc)
            if mark is not None and end <= mark:
                total, n, rides, nan = state.pop(start)
                avg = float("nan") if nan else (total / n if n else None)
                emitted[start] = (avg, rides, b)
        times = [t for _, _, t, _ in by_batch.get(b, []) if t is not None]
        if times:
            seen_max = max(times) if seen_max is None else max(seen_max, max(times))
        prev_mark = mark
    return emitted, dropped


def simulate(lines, size=300, slide=60, delay=60, empty_after=None):
    """Micro-batch rules over keyed rows, one batch at a time.

    ``lines``: (line_id, batch_id, event_time or None, key, value or None, used).
    Every row with an event time moves the watermark; only used rows count in
    the windows of their key.  With ``empty_after``, an empty batch runs
    after the last batch below it (a stop and restart).  Returns the emitted
    windows {(key, start): (values, emitting step)} and the steps
    [(step id, max event time, watermark, windows emitted)].
    """
    batches = sorted({row[1] for row in lines})
    seq = []
    for b in batches:
        if empty_after is not None and seq and seq[-1][1] < empty_after <= b and not seq[-1][0]:
            seq.append((True, seq[-1][1]))
        seq.append((False, b))
    seq.append((True, batches[-1] + 1))
    by_batch = {}
    for row in lines:
        by_batch.setdefault(row[1], []).append(row)
    state, emitted, steps = {}, {}, []
    seen_max, prev_mark = None, None
    for k, (empty, b) in enumerate(seq):
        rows = [] if empty else by_batch[b]
        mark = None if seen_max is None else seen_max - timedelta(seconds=delay)
        late = prev_mark if k > 0 else None
        for line_id, _, t, key, value, used in rows:
            if t is None or not used:
                continue
            epoch = int(t.timestamp())
            last = epoch - epoch % slide
            for start in range(last - size + slide, last + 1, slide):
                end = datetime.fromtimestamp(start + size, timezone.utc)
                if late is not None and end <= late:
                    continue
                state.setdefault((key, start), []).append(value)
        count = 0
        for ks in sorted(state, key=lambda x: (x[1], str(x[0]))):
            end = datetime.fromtimestamp(ks[1] + size, timezone.utc)
            if mark is not None and end <= mark:
                emitted[ks] = (state.pop(ks), b)
                count += 1
        times = [r[2] for r in rows if r[2] is not None]
        batch_max = max(times) if times else None
        if batch_max is not None:
            seen_max = batch_max if seen_max is None else max(seen_max, batch_max)
        steps.append((b, batch_max, mark, count))
        prev_mark = mark
    return emitted, steps


def mean(values):
    present = [v for v in values if v is not None]
    if any(math.isnan(v) for v in present):
        return float("nan")
    return sum(present) / len(present) if present else None
