"""Jobs on user events. All events are made up for the tests or come from the test tables."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile

from tafelwerk.plans.events import previous_other, sessions
from tafelwerk.sources.tables import read_table

EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"


def made_up_events(n=400, users=3, seed=1):
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    odd = [None, "[1]", "x", "{}", "5", '{"a": null}', '{"a": null, "B": "x: 1.50, \\" y"}', '{"a": 01}']
    props = lambda: rng.choice([*odd, '{"a": 1.50, "b": true}', json.dumps({rng.choice("aAb"): rng.randrange(9)})])
    return [(i, start + dt.timedelta(minutes=rng.choice([0, 30, 61]) * rng.randrange(300)), rng.randrange(users),
             rng.choice(["view", "view", "view", "click", "buy"]), 1.0, props()) for i in range(n)]


def test_previous_other_event_across_ranges(spark):
    events = made_up_events() + [(900 + i, dt.datetime(2023, 1, 1 + i), 9, "view", 1.0, None) for i in range(5)]
    for unit in ["minute", "day", "year"]:
        got = previous_other(spark.createDataFrame(events, EVENTS), unit).collect()
        assert len(got) == len(events)
        for r in got:
            others = [(e[1], e[3]) for e in events if e[2] == r.user_id and e[1] < r.ts and e[3] != r.event_type]
            last = max((o[0] for o in others), default=None)
            assert r.prev_ts == last
            assert r.prev_type == min((t for at, t in others if at == last), default=None)


def test_sessions_end_after_a_pause(spark):
    start = dt.datetime(2024, 5, 1, 11, 59)
    hours = [0, 12, 24.001, 30, 41.9, 54]
    events = [(i, start + dt.timedelta(hours=h), 1, str(i), 0.0, None) for i, h in enumerate(hours)]
    got = sessions(spark.createDataFrame(events, EVENTS)).orderBy("session_no").collect()
    assert [r.path for r in got] == [["0", "1"], ["2", "3", "4"], ["5"]]


def expected_properties(events):
    found = {}
    for _, ts, user, _, _, props in sorted(events, key=lambda e: (e[1], e[0], e[5] or "")):
        try:
            values = json.loads(props or "0", parse_float=str)
        except ValueError:
            continue
        for name, value in values.items() if isinstance(values, dict) else ():
            text = {True: "true", False: "false"}[value] if isinstance(value, bool) else value
            found[user, name] = None if value is None else (str(text), ts)
    return {key: value for key, value in found.items() if value}
