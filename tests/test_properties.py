"""Brute-force checks of the stateful release cursor, the choice of the
current squad and lineup changes, on many random cases."""

import random
from collections import Counter

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from builders import at, frame, squad_body
from league_analytics.operators.lineup import lineup_changes
from league_analytics.sources.squads import current_squads
from league_analytics.streaming.release import advance
from test_reports import MG


class _State:
    """Stand-in for Spark's group state, for calling the state function
    directly."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def _polls(draw_list):
    rows = []
    for i, (period, seq, valid, completed) in enumerate(draw_list):
        rows.append({"period": period, "snapshot_seq": seq, "fetched_at": pd.Timestamp(at(i)), "valid": valid, "completed": completed})
    return pd.DataFrame(rows, columns=["period", "snapshot_seq", "fetched_at", "valid", "completed"])


def _simulate(polls):
    status, cursor, out = {}, 1, []
    for _, p in polls.iterrows():
        if not p.valid or p.period < cursor:
            continue
        if p.period not in status or p.snapshot_seq > status[p.period][0]:
            status[p.period] = (p.snapshot_seq, p.completed)
        while status.get(cursor, (0, False))[1]:
            out.append(cursor)
            cursor += 1
    return out


poll = st.tuples(st.integers(1, 6), st.integers(1, 4), st.booleans(), st.booleans())


@settings(max_examples=200, deadline=None)
@given(st.lists(poll, max_size=30), st.lists(st.integers(0, 30), max_size=4))
def test_release_cursor_is_the_same_across_batches(polls, cuts):
    df = _polls(polls)
    whole = pd.concat(list(advance(("s",), iter([df]), _State())))
    state = _State()
    parts = []
    bounds = sorted({0, len(df), *[c for c in cuts if c <= len(df)]})
    for lo, hi in zip(bounds, bounds[1:]):
        parts += list(advance(("s",), iter([df.iloc[lo:hi]]), state))
    # A replay of the last batch releases nothing more.
    if len(bounds) > 1:
        parts += list(advance(("s",), iter([df.iloc[bounds[-2]:bounds[-1]]]), state))
    split = pd.concat(parts) if parts else whole.iloc[0:0]
    assert list(whole["period"]) == list(split["period"]) == _simulate(df)
    assert list(whole["release_order"]) == list(range(1, len(whole) + 1))


def test_current_squad_choice_matches_brute_force(spark):
    rnd = random.Random(3)
    rows, expected, request = [], {}, 0
    for manager in range(1, 60):
        for period in (1, 2):
            landings = []
            for _ in range(rnd.randint(1, 5)):
                request += 1
                valid = rnd.random() < 0.7
                body = squad_body(None, {"event": period}, [(1, 1)]) if valid else rnd.choice(['"busy"', "{bad", '{"detail":"Not found."}'])
                landing = (request, rnd.randint(1, 3), manager, period, rnd.randint(1, 3), at(request), 200, body)
                landings.append((landing, valid))
                if rnd.random() < 0.2:
                    landings.append((landing, valid))  # a re-landed copy
            rows += [landing for landing, _ in landings]
            good = [landing for landing, valid in landings if valid]
            if good:
                best = max(good, key=lambda r: (r[4], r[0]))
                expected[(manager, period)] = (best[0], best[4], len(landings))
    got = current_squads(frame(spark, "squad_payloads", rows)).collect()
    assert {(r.manager_id, r.period): (r.request_id, r.snapshot_seq, r.landings) for r in got} == expected


def test_lineup_changes_match_brute_force(spark):
    rnd = random.Random(9)
    rows = []
    for manager in range(1, 40):
        for g in (1, 2, 3):
            for _ in range(rnd.randint(0, 6)):
                pid = rnd.randint(1, 8)
                has_stats = rnd.random() < 0.9
                mult = rnd.choice([0, 1, 1, 2])
                rows.append((manager, pid, mult, g if has_stats else None, 1, 0, 0, False, f"P{pid}", 2, mult, g))
    got = {(r.manager_id, r.period, r.id, r.direction) for r in lineup_changes(spark.createDataFrame(rows, MG), [1, 2, 3]).collect()}
    lineups = Counter((m, gw, pid) for m, pid, mult, gw, *_ in rows if mult > 0 and gw is not None)
    want = set()
    for (m, gw, pid), n in lineups.items():
        if n == 1 and gw >= 2 and lineups.get((m, gw - 1, pid), 0) == 0:
            want.add((m, gw, pid, "in"))
        if n == 1 and gw + 1 <= 3 and lineups.get((m, gw + 1, pid), 0) == 0:
            want.add((m, gw + 1, pid, "out"))
    assert got == want
