"""Reference SQL (DuckDB dialect) for the main tables and reports.

Each constant restates one query's result directly from its definition,
over the five landed tables registered as views under their own names.
The test suite runs them with DuckDB and compares them with the Spark
results; they are deliberately plain (window ranks, row numbers,
correlated joins) rather than written for scale.
"""

from __future__ import annotations

from league_analytics.functions.metrics import METRICS
from league_analytics.sources.dimensions import INT_STATS

# Common definitions: released gameweeks, current squads, league members,
# the three season tables.
_METRIC_TYPES = ", ".join(f'"{m}":"VARCHAR"' for m in METRICS)
_ELEMENT_TYPE = (
    '[{"id":"BIGINT","stats":{"total_points":"BIGINT","bonus":"BIGINT","yellow_cards":"BIGINT",'
    '"in_dreamteam":"BOOLEAN",' + _METRIC_TYPES + "}}]"
)


def _metric(m: str) -> str:
    t = f"regexp_replace(e.stats.{m}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN CAST({t} AS DOUBLE) END AS {m}"
    )


SEASON_CTES = f"""
polls AS (
  SELECT period, arg_max(body, snapshot_seq) AS body
  FROM fixture_payloads
  WHERE json_valid(body) AND json_type(body) = 'ARRAY'
  GROUP BY period
),
completed AS (
  SELECT period,
         coalesce(list_bool_and(list_transform(from_json(body, '[{{"finished":"BOOLEAN"}}]'),
                                               lambda x: coalesce(x.finished, false))), true) AS completed
  FROM polls
),
released AS (
  SELECT period FROM (
    SELECT period, row_number() OVER (ORDER BY period) AS n
    FROM completed WHERE completed AND period >= 1
  ) WHERE n = period
),
last_released AS (SELECT max(period) AS g FROM released),
valid_squads AS (
  SELECT * FROM squad_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_exists(body, '$.active_chip')
    AND json_type(body, '$.entry_history') = 'OBJECT'
    AND json_type(body, '$.picks') = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(json_extract(body, '$.picks[*]'),
                                lambda p: json_exists(p, '$.element') AND json_exists(p, '$.multiplier'))), true)
),
current_squads AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY manager_id, period
                                 ORDER BY snapshot_seq DESC, request_id DESC) AS rn
    FROM valid_squads
  ) WHERE rn = 1
),
perf AS (
  SELECT manager_id,
         json_extract_string(body, '$.active_chip') AS chip,
         TRY_CAST(json_extract_string(body, '$.entry_history.event') AS BIGINT) AS event,
         TRY_CAST(json_extract_string(body, '$.entry_history.points') AS BIGINT) AS points,
         TRY_CAST(json_extract_string(body, '$.entry_history.total_points') AS BIGINT) AS total_points,
         TRY_CAST(json_extract_string(body, '$.entry_history.points_on_bench') AS BIGINT) AS points_on_bench,
         TRY_CAST(json_extract_string(body, '$.entry_history.event_transfers_cost') AS BIGINT) AS event_transfers_cost,
         TRY_CAST(json_extract_string(body, '$.entry_history.event_transfers') AS BIGINT) AS event_transfers,
         TRY_CAST(json_extract_string(body, '$.entry_history.bank') AS BIGINT) AS bank,
         TRY_CAST(json_extract_string(body, '$.entry_history.value') AS BIGINT) AS value,
         TRY_CAST(json_extract_string(body, '$.entry_history.banked_transfers') AS BIGINT) AS banked_transfers,
         period
  FROM current_squads WHERE period IN (SELECT period FROM released)
),
listings AS (
  SELECT league_id, page, snapshot_seq, fetched_at,
         unnest(from_json(json_extract(body, '$.standings.results'),
                '[{{"entry":"BIGINT","entry_name":"VARCHAR","player_name":"VARCHAR"}}]')) AS r
  FROM league_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.standings.results') = 'ARRAY'
),
members AS (
  SELECT league_id, manager_id, entry_name, player_name FROM (
    SELECT league_id, r.entry AS manager_id, r.entry_name AS entry_name, r.player_name AS player_name,
           row_number() OVER (PARTITION BY league_id, r.entry
                              ORDER BY snapshot_seq DESC, fetched_at ASC, page ASC) AS rn
    FROM listings
  ) WHERE rn = 1
),
live_current AS (
  SELECT period, arg_max(body, snapshot_seq) AS body
  FROM live_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.elements') = 'ARRAY'
  GROUP BY period
),
boot_current AS (
  SELECT arg_max(body, snapshot_seq) AS body
  FROM bootstrap_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.elements') = 'ARRAY' AND json_type(body, '$.teams') = 'ARRAY'
),
people AS (
  SELECT p.id AS id, p.first_name AS first_name, p.second_name AS second_name,
         p.first_name || ' ' || p.second_name AS full_name, p.team AS team_id, p.element_type AS position
  FROM (SELECT unnest(from_json(json_extract(body, '$.elements'),
        '[{{"id":"BIGINT","first_name":"VARCHAR","second_name":"VARCHAR","team":"BIGINT","element_type":"BIGINT"}}]')) AS p
        FROM boot_current)
),
clubs AS (
  SELECT t.id AS team_id, t.name AS team_name
  FROM (SELECT unnest(from_json(json_extract(body, '$.teams'), '[{{"id":"BIGINT","name":"VARCHAR"}}]')) AS t
        FROM boot_current)
),
elements AS (
  SELECT period, unnest(from_json(json_extract(body, '$.elements'), '{_ELEMENT_TYPE}')) AS e
  FROM live_current WHERE period IN (SELECT period FROM released)
),
pg AS (
  SELECT e.id AS id, period AS gameweek, e.stats.total_points AS total_points, e.stats.bonus AS bonus,
         e.stats.yellow_cards AS yellow_cards, e.stats.in_dreamteam AS in_dreamteam,
         {", ".join(_metric(m) for m in METRICS)},
         pe.first_name, pe.second_name, pe.full_name, pe.team_id, pe.position, c.team_name,
         period
  FROM elements
  LEFT JOIN people pe ON pe.id = e.id
  LEFT JOIN clubs c ON c.team_id = pe.team_id
),
squad_picks AS (
  SELECT manager_id, period,
         unnest(from_json(json_extract(body, '$.picks'), '[{{"element":"BIGINT","multiplier":"BIGINT"}}]')) AS p
  FROM current_squads WHERE period IN (SELECT period FROM released)
),
mg AS (
  SELECT k.manager_id, k.p.element AS id, k.p.multiplier AS multiplier,
         pg.gameweek, pg.total_points, pg.bonus, pg.yellow_cards, pg.in_dreamteam,
         {", ".join(f"pg.{m}" for m in METRICS)},
         pg.first_name, pg.second_name, pg.full_name, pg.team_id, pg.position, pg.team_name,
         pg.total_points * k.p.multiplier AS actual_points, k.period
  FROM squad_picks k LEFT JOIN pg ON pg.period = k.period AND pg.id = k.p.element
)
"""


def _with(body: str) -> str:
    return "WITH " + SEASON_CTES.strip() + "\n" + body


READY_GAMEWEEKS_SQL = _with("SELECT period FROM released")

CURRENT_SQUADS_SQL = _with(
    """
, landings AS (SELECT manager_id, period, count(*) AS landings FROM squad_payloads GROUP BY ALL)
SELECT c.manager_id, c.period, c.request_id, c.snapshot_seq, timezone('UTC', c.fetched_at) AS fetched_at, l.landings
FROM current_squads c JOIN landings l USING (manager_id, period)
"""
)

MANAGER_GAMEWEEK_PERFORMANCE_SQL = _with("SELECT * FROM perf")

LEAGUE_MEMBERS_SQL = _with("SELECT * FROM members")

PLAYER_GAMEWEEK_SQL = _with("SELECT * FROM pg")

MANAGER_GAMEWEEK_SQL = _with("SELECT * FROM mg")

MANAGER_RANK_SQL = _with(
    """
SELECT m.league_id, m.manager_id, g AS "Gameweek",
       CAST(rank() OVER (PARTITION BY m.league_id
                         ORDER BY p.total_points DESC NULLS LAST, m.manager_id ASC) AS BIGINT) AS "Rank"
FROM members m JOIN perf p USING (manager_id), last_released
WHERE p.event = g
"""
)

CHIP_USAGE_SQL = _with(
    """
, x AS (
  SELECT m.league_id, m.manager_id, p.points, p.chip
  FROM members m JOIN perf p USING (manager_id), last_released WHERE p.event = g
)
SELECT league_id, manager_id, (SELECT g FROM last_released) AS "Gameweek", points AS "Points",
       coalesce(chip, 'None') AS "Chip",
       CASE WHEN chip IS NOT NULL THEN 1.0 / count(chip) OVER (PARTITION BY league_id) ELSE 0.0 END AS counter
FROM x
"""
)

TRANSFERS_SQL = _with(
    """
, lineup AS (SELECT * FROM mg WHERE multiplier > 0 AND gameweek IS NOT NULL),
now_l AS (
  SELECT manager_id, id, count(*) AS n, any_value(full_name) AS full_name, any_value(total_points) AS pts
  FROM lineup, last_released WHERE gameweek = g GROUP BY manager_id, id
),
before_l AS (
  SELECT manager_id, id, count(*) AS n, any_value(full_name) AS full_name
  FROM lineup, last_released WHERE gameweek = g - 1 GROUP BY manager_id, id
),
ins AS (
  SELECT a.manager_id, sum(a.pts) AS pts,
         string_agg(a.full_name, ', ' ORDER BY a.full_name) AS names
  FROM now_l a LEFT JOIN before_l b USING (manager_id, id)
  WHERE a.n = 1 AND b.n IS NULL GROUP BY a.manager_id
),
scored AS (SELECT id, sum(total_points) AS pts FROM pg, last_released WHERE gameweek = g GROUP BY id),
outs AS (
  SELECT b.manager_id, sum(s.pts) AS pts,
         string_agg(b.full_name, ', ' ORDER BY b.full_name) AS names
  FROM before_l b LEFT JOIN now_l a USING (manager_id, id) LEFT JOIN scored s ON s.id = b.id
  WHERE b.n = 1 AND a.n IS NULL GROUP BY b.manager_id
)
SELECT m.league_id, m.manager_id, CAST(i.pts AS BIGINT) AS points_from_players_in,
       CAST(o.pts AS BIGINT) AS points_from_players_out,
       i.names AS players_transferred_in, o.names AS players_transferred_out,
       (SELECT g FROM last_released) AS "Gameweek"
FROM members m JOIN ins i USING (manager_id) JOIN outs o USING (manager_id)
"""
)

POINTS_ON_BENCH_SQL = _with(
    """
, squad AS (SELECT * FROM mg, last_released WHERE gameweek = g),
by_pos AS (
  SELECT *, row_number() OVER (PARTITION BY manager_id, position
              ORDER BY total_points DESC NULLS LAST, multiplier DESC NULLS LAST, id ASC NULLS LAST) AS rp,
         CASE position WHEN 1 THEN 1 WHEN 2 THEN 3 WHEN 3 THEN 2 WHEN 4 THEN 1 END AS quota
  FROM squad
),
quota AS (SELECT *, coalesce(rp <= quota, false) AS in_quota FROM by_pos),
flex AS (
  SELECT *, row_number() OVER (PARTITION BY manager_id, (position IN (2, 3, 4) AND NOT in_quota)
              ORDER BY total_points DESC NULLS LAST, multiplier DESC NULLS LAST, id ASC NULLS LAST) AS rf
  FROM quota
),
chosen AS (SELECT *, in_quota OR (position IN (2, 3, 4) AND NOT in_quota AND rf <= 4) AS selected FROM flex),
totals AS (
  SELECT manager_id,
         sum(CASE WHEN selected THEN CASE WHEN multiplier = 0 THEN total_points ELSE actual_points END END) AS b,
         sum(CASE WHEN selected THEN total_points END)
           + (max(multiplier) - 1) * max(CASE WHEN selected THEN total_points END) AS c
  FROM chosen GROUP BY manager_id
),
joined AS (
  SELECT t.manager_id, t.b, t.c, p.points AS p, p.points_on_bench
  FROM totals t JOIN perf p ON p.manager_id = t.manager_id, last_released WHERE p.event = g
)
SELECT m.league_id, j.manager_id, j.p AS original_total,
       CAST(CASE WHEN j.b < j.p THEN j.p ELSE j.b END AS BIGINT) AS best_team_total,
       CAST(CASE WHEN j.b < j.p THEN j.p + j.c - j.b ELSE j.c END AS BIGINT) AS best_team_total_with_captain,
       j.points_on_bench, CAST(j.b - j.p AS BIGINT) AS unutilised_bench_points,
       (SELECT g FROM last_released) AS "Gameweek"
FROM members m JOIN joined j USING (manager_id)
"""
)

SUMMARY_STATS_SQL = _with(
    """
, mp AS (SELECT m.league_id, p.* FROM members m JOIN perf p USING (manager_id), last_released WHERE p.event <= g),
mm AS (SELECT m.league_id, x.* FROM members m JOIN mg x USING (manager_id), last_released WHERE x.gameweek <= g),
low AS (SELECT league_id, manager_id, min(points) AS v FROM mp WHERE event <> 7 GROUP BY ALL),
high AS (SELECT league_id, manager_id, max(points) AS v FROM mp GROUP BY ALL),
cap AS (SELECT league_id, manager_id, sum(actual_points) AS v FROM mm WHERE multiplier > 1 GROUP BY ALL),
dream AS (SELECT league_id, manager_id, count(*) FILTER (WHERE in_dreamteam) AS v FROM mm GROUP BY ALL),
bonus AS (SELECT league_id, manager_id, sum(bonus) AS v FROM mm GROUP BY ALL),
yellow AS (SELECT league_id, manager_id, sum(yellow_cards) AS v FROM mm GROUP BY ALL),
bench AS (SELECT league_id, manager_id, sum(points_on_bench) AS v FROM mp GROUP BY ALL),
cost AS (SELECT league_id, manager_id, sum(event_transfers_cost) AS v FROM mp GROUP BY ALL),
named AS (
  SELECT league_id, manager_id, count(*) AS v FROM mm
  WHERE multiplier > 1 AND full_name = 'Tavo Lindqvar' GROUP BY ALL
),
stats AS (
  SELECT league_id, 'Fewest Points in a Gameweek' AS "Statistic",
         CASE WHEN count(*) FILTER (WHERE v IS NULL) > 0 THEN NULL ELSE min(v) END AS "Value"
  FROM low GROUP BY league_id
  UNION ALL SELECT league_id, 'Most Points in a Gameweek', max(v) FROM high GROUP BY league_id
  UNION ALL SELECT league_id, 'Fewest Total Points from Captains',
         CASE WHEN count(*) FILTER (WHERE v IS NULL) > 0 THEN NULL ELSE min(v) END FROM cap GROUP BY league_id
  UNION ALL SELECT league_id, 'Greatest Total Points from Captains', max(v) FROM cap GROUP BY league_id
  UNION ALL SELECT league_id, 'Most players in the Dreamteam', max(v) FROM dream GROUP BY league_id
  UNION ALL SELECT league_id, 'Greatest Total Bonus Points', arg_max_null(v, manager_id) FROM bonus GROUP BY league_id
  UNION ALL SELECT league_id, 'Most Yellow Cards in Total', max(v) FROM yellow GROUP BY league_id
  UNION ALL SELECT league_id, 'Most Points on the Bench', max(v) FROM bench GROUP BY league_id
  UNION ALL SELECT league_id, 'Highest Total Transfer Cost', max(v) FROM cost GROUP BY league_id
  UNION ALL SELECT league_id, 'Most times a manager captained Tavo Lindqvar', max(v) FROM named GROUP BY league_id
)
SELECT league_id, "Statistic", CAST("Value" AS BIGINT) AS "Value" FROM stats
"""
)

MISSING_PAYLOADS_SQL = _with(
    """
, landed AS (SELECT manager_id, period, count(*) AS n FROM squad_payloads GROUP BY ALL),
good AS (SELECT DISTINCT manager_id, period FROM valid_squads)
SELECT m.league_id, m.manager_id, r.period, CAST(coalesce(l.n, 0) AS BIGINT) AS landed_invalid
FROM members m CROSS JOIN released r
LEFT JOIN good g ON g.manager_id = m.manager_id AND g.period = r.period
LEFT JOIN landed l ON l.manager_id = m.manager_id AND l.period = r.period
WHERE g.manager_id IS NULL
"""
)

REQUEST_PATHS_SQL = _with(
    """
, managers AS (SELECT manager_id, count(*) AS leagues FROM members GROUP BY manager_id)
SELECT m.manager_id, r.period,
       'entry/' || CAST(m.manager_id AS VARCHAR) || '/event/' || CAST(r.period AS VARCHAR) || '/picks/' AS path,
       m.leagues
FROM managers m CROSS JOIN released r
"""
)

CHIP_PLAYER_COUNT_SQL = _with(
    """
SELECT m.league_id, p.event, count(*) AS members, count(p.chip) AS chip_players
FROM members m JOIN perf p USING (manager_id)
WHERE p.event IN (SELECT period FROM released)
GROUP BY m.league_id, p.event
"""
)

CAPTAIN_PICKS_SQL = _with(
    """
SELECT manager_id, period, id, full_name, multiplier, total_points, actual_points
FROM mg WHERE multiplier > 1
"""
)

BEST_TEAM_TOTALS_SQL = _with(
    """
, squad AS (SELECT * FROM mg WHERE gameweek IS NOT NULL),
by_pos AS (
  SELECT *, row_number() OVER (PARTITION BY manager_id, period, position
              ORDER BY total_points DESC NULLS LAST, multiplier DESC NULLS LAST, id ASC NULLS LAST) AS rp,
         CASE position WHEN 1 THEN 1 WHEN 2 THEN 3 WHEN 3 THEN 2 WHEN 4 THEN 1 END AS quota
  FROM squad
),
quota AS (SELECT *, coalesce(rp <= quota, false) AS in_quota FROM by_pos),
flex AS (
  SELECT *, row_number() OVER (PARTITION BY manager_id, period, (position IN (2, 3, 4) AND NOT in_quota)
              ORDER BY total_points DESC NULLS LAST, multiplier DESC NULLS LAST, id ASC NULLS LAST) AS rf
  FROM quota
),
chosen AS (SELECT *, in_quota OR (position IN (2, 3, 4) AND NOT in_quota AND rf <= 4) AS selected FROM flex)
SELECT manager_id, period,
       CAST(sum(CASE WHEN selected THEN CASE WHEN multiplier = 0 THEN total_points ELSE actual_points END END) AS BIGINT) AS best_total,
       CAST(sum(CASE WHEN selected THEN total_points END)
            + (max(multiplier) - 1) * max(CASE WHEN selected THEN total_points END) AS BIGINT) AS best_total_captain
FROM chosen GROUP BY manager_id, period
"""
)

LINEUP_DIFF_SQL = _with(
    """
, lineup AS (
  SELECT manager_id, gameweek, id, count(*) AS n, any_value(full_name) AS full_name
  FROM mg WHERE multiplier > 0 AND gameweek IS NOT NULL GROUP BY ALL
),
targets AS (SELECT period FROM released WHERE period >= 2)
SELECT a.manager_id, a.gameweek AS period, a.id, 'in' AS direction, a.full_name
FROM lineup a JOIN targets t ON t.period = a.gameweek
LEFT JOIN lineup b ON b.manager_id = a.manager_id AND b.id = a.id AND b.gameweek = a.gameweek - 1
WHERE a.n = 1 AND b.n IS NULL
UNION ALL
SELECT b.manager_id, b.gameweek + 1 AS period, b.id, 'out' AS direction, b.full_name
FROM lineup b JOIN targets t ON t.period = b.gameweek + 1
LEFT JOIN lineup a ON a.manager_id = b.manager_id AND a.id = b.id AND a.gameweek = b.gameweek + 1
WHERE b.n = 1 AND a.n IS NULL
"""
)

PLAYERS_SQL = _with(
    """
SELECT id, first_name, second_name, full_name, team_id, position,
       (SELECT max(snapshot_seq) FROM bootstrap_payloads
        WHERE json_valid(body) AND json_type(body) = 'OBJECT'
          AND json_type(body, '$.elements') = 'ARRAY' AND json_type(body, '$.teams') = 'ARRAY') AS snapshot_seq
FROM people
"""
)

TEAMS_SQL = _with("SELECT team_id, team_name FROM clubs")

_ALL_STATS_TYPE = (
    '[{"id":"BIGINT","stats":{'
    + ", ".join(f'"{c}":"BIGINT"' for c in INT_STATS)
    + ', "in_dreamteam":"BOOLEAN", '
    + _METRIC_TYPES
    + "}}]"
)

PLAYER_STATS_SQL = _with(
    f"""
, live_latest AS (
  SELECT period, arg_max(body, snapshot_seq) AS body, max(snapshot_seq) AS snapshot_seq
  FROM live_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.elements') = 'ARRAY'
  GROUP BY period
),
all_elements AS (
  SELECT period, snapshot_seq, unnest(from_json(json_extract(body, '$.elements'), '{_ALL_STATS_TYPE}')) AS e
  FROM live_latest
)
SELECT e.id AS id, period AS gameweek, {", ".join(f"e.stats.{c} AS {c}" for c in INT_STATS)},
       e.stats.in_dreamteam AS in_dreamteam, {", ".join(f"e.stats.{m} AS {m}" for m in METRICS)}, snapshot_seq
FROM all_elements
"""
)

PICKS_SQL = _with(
    """
, all_current AS (
  SELECT manager_id, period, snapshot_seq,
         unnest(from_json(json_extract(body, '$.picks'),
                '[{"element":"BIGINT","position":"BIGINT","multiplier":"BIGINT","is_captain":"BOOLEAN","is_vice_captain":"BOOLEAN"}]')) AS p
  FROM current_squads
)
SELECT manager_id, period, p.element AS element, p.position AS slot, p.multiplier AS multiplier,
       p.is_captain AS is_captain, p.is_vice_captain AS is_vice_captain, snapshot_seq
FROM all_current
"""
)

MANAGER_HISTORY_SQL = _with(
    """
SELECT manager_id, period,
       json_extract_string(body, '$.active_chip') AS chip,
       """
    + ",\n       ".join(
        f"TRY_CAST(json_extract_string(body, '$.entry_history.{f}') AS BIGINT) AS {f}"
        for f in ("event", "points", "total_points", "bank", "value", "event_transfers",
                  "event_transfers_cost", "points_on_bench", "banked_transfers")
    )
    + """,
       snapshot_seq, timezone('UTC', fetched_at) AS fetched_at
FROM current_squads
"""
)

FIXTURES_SQL = _with(
    """
, latest_polls AS (
  SELECT period, arg_max(body, snapshot_seq) AS body, max(snapshot_seq) AS snapshot_seq
  FROM fixture_payloads WHERE json_valid(body) AND json_type(body) = 'ARRAY' GROUP BY period
),
matches AS (
  SELECT period, snapshot_seq,
         from_json(body, '[{"id":"BIGINT","team_h":"BIGINT","team_a":"BIGINT","kickoff_time":"VARCHAR","started":"BOOLEAN","finished":"BOOLEAN"}]') AS m
  FROM latest_polls
)
SELECT period, x.id AS match_id, x.team_h AS team_h, x.team_a AS team_a,
       timezone('UTC', TRY_CAST(x.kickoff_time AS TIMESTAMPTZ)) AS kickoff_time,
       x.started AS started, x.finished AS finished, snapshot_seq
FROM matches, unnest(CASE WHEN len(m) = 0 THEN [NULL] ELSE m END) AS u(x)
"""
)

GAMEWEEK_COMPLETED_SQL = _with(
    """
SELECT c.period, c.completed, p.snapshot_seq
FROM completed c JOIN (
  SELECT period, max(snapshot_seq) AS snapshot_seq FROM fixture_payloads
  WHERE json_valid(body) AND json_type(body) = 'ARRAY' GROUP BY period
) p USING (period)
"""
)

PLAYERS_IN_SQL = _with(
    """
, lineup AS (
  SELECT manager_id, gameweek, id, count(*) AS n, any_value(full_name) AS full_name, any_value(total_points) AS pts
  FROM mg WHERE multiplier > 0 AND gameweek IS NOT NULL GROUP BY manager_id, gameweek, id
)
SELECT a.manager_id, a.gameweek AS period, count(*) AS arrivals, CAST(sum(a.pts) AS BIGINT) AS points_in,
       string_agg(a.full_name, ', ' ORDER BY a.full_name) AS players_in
FROM lineup a
LEFT JOIN lineup b ON b.manager_id = a.manager_id AND b.id = a.id AND b.gameweek = a.gameweek - 1
WHERE a.n = 1 AND b.n IS NULL AND a.gameweek >= 2 AND a.gameweek IN (SELECT period FROM released)
GROUP BY a.manager_id, a.gameweek
"""
)

PLAYERS_OUT_SQL = _with(
    """
, lineup AS (
  SELECT manager_id, gameweek, id, count(*) AS n, any_value(full_name) AS full_name
  FROM mg WHERE multiplier > 0 AND gameweek IS NOT NULL GROUP BY manager_id, gameweek, id
),
scored AS (SELECT gameweek, id, sum(total_points) AS pts FROM pg GROUP BY gameweek, id)
SELECT b.manager_id, b.gameweek + 1 AS period, count(*) AS departures, CAST(sum(s.pts) AS BIGINT) AS points_out,
       string_agg(b.full_name, ', ' ORDER BY b.full_name) AS players_out
FROM lineup b
LEFT JOIN lineup a ON a.manager_id = b.manager_id AND a.id = b.id AND a.gameweek = b.gameweek + 1
LEFT JOIN scored s ON s.id = b.id AND s.gameweek = b.gameweek + 1
WHERE b.n = 1 AND a.n IS NULL AND b.gameweek + 1 IN (SELECT period FROM released)
GROUP BY b.manager_id, b.gameweek + 1
"""
)

CHIP_SHARE_BY_CHIP_SQL = _with(
    """
, x AS (
  SELECT m.league_id, p.event AS g, p.chip FROM members m JOIN perf p USING (manager_id)
  WHERE p.event IN (SELECT period FROM released)
),
shares AS (
  SELECT league_id, g, coalesce(chip, 'None') AS chip,
         CASE WHEN chip IS NOT NULL THEN 1.0 / count(chip) OVER (PARTITION BY league_id, g) ELSE 0.0 END AS counter
  FROM x
)
SELECT league_id, g AS "Gameweek", chip AS "Chip", sum(counter) AS share, count(*) AS managers
FROM shares GROUP BY league_id, g, chip
"""
)

PLAYER_SNAPSHOTS_SQL = _with(
    """
, snaps AS (
  SELECT snapshot_seq, any_value(body) AS body, any_value(fetched_at) AS fetched_at
  FROM bootstrap_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.elements') = 'ARRAY' AND json_type(body, '$.teams') = 'ARRAY'
  GROUP BY snapshot_seq
),
snap_people AS (
  SELECT snapshot_seq, fetched_at, unnest(from_json(json_extract(body, '$.elements'),
    '[{"id":"BIGINT","first_name":"VARCHAR","second_name":"VARCHAR","team":"BIGINT","element_type":"BIGINT"}]')) AS p
  FROM snaps
),
snap_clubs AS (
  SELECT snapshot_seq, t.id AS team_id, min(t.name) AS team_name
  FROM (SELECT snapshot_seq, unnest(from_json(json_extract(body, '$.teams'), '[{"id":"BIGINT","name":"VARCHAR"}]')) AS t FROM snaps)
  GROUP BY ALL
)
SELECT s.snapshot_seq, p.id AS id, p.first_name AS first_name, p.second_name AS second_name,
       p.first_name || ' ' || p.second_name AS full_name, p.team AS team_id, c.team_name,
       p.element_type AS position, timezone('UTC', s.fetched_at) AS fetched_at
FROM snap_people s LEFT JOIN snap_clubs c ON c.snapshot_seq = s.snapshot_seq AND c.team_id = s.p.team
"""
)

BEST_ELEVEN_SQL = _with(
    """
, squad AS (SELECT * FROM mg WHERE gameweek IS NOT NULL),
by_pos AS (
  SELECT *, row_number() OVER (PARTITION BY manager_id, period, position
              ORDER BY total_points DESC NULLS LAST, multiplier DESC NULLS LAST, id ASC NULLS LAST) AS rp,
         CASE position WHEN 1 THEN 1 WHEN 2 THEN 3 WHEN 3 THEN 2 WHEN 4 THEN 1 END AS quota
  FROM squad
),
quota AS (SELECT *, coalesce(rp <= quota, false) AS in_quota FROM by_pos),
flex AS (
  SELECT *, row_number() OVER (PARTITION BY manager_id, period, (position IN (2, 3, 4) AND NOT in_quota)
              ORDER BY total_points DESC NULLS LAST, multiplier DESC NULLS LAST, id ASC NULLS LAST) AS rf
  FROM quota
),
chosen AS (
  SELECT *, CASE WHEN in_quota THEN 'quota'
                 WHEN position IN (2, 3, 4) AND NOT in_quota AND rf <= 4 THEN 'flex' END AS selected_as
  FROM flex
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY manager_id, period
              ORDER BY total_points DESC NULLS LAST, multiplier DESC NULLS LAST, id ASC NULLS LAST) AS rs
  FROM chosen WHERE selected_as IS NOT NULL
)
SELECT manager_id, period, id, position, total_points, multiplier, selected_as, rs = 1 AS is_best_captain
FROM ordered
"""
)

PARSE_METRICS_SQL = _with(
    f"""
, live_latest AS (
  SELECT period, arg_max(body, snapshot_seq) AS body
  FROM live_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.elements') = 'ARRAY'
  GROUP BY period
),
texts AS (
  SELECT period, e.id AS id, unnest([{", ".join(f"'{m}'" for m in METRICS)}]) AS metric,
         unnest([{", ".join(f"e.stats.{m}" for m in METRICS)}]) AS text
  FROM (SELECT period, unnest(from_json(json_extract(body, '$.elements'), '{_ELEMENT_TYPE}')) AS e FROM live_latest)
),
trimmed AS (SELECT *, regexp_replace(text, '^\\s+|\\s+$', '', 'g') AS t FROM texts)
SELECT period, id, metric, text,
       CASE WHEN regexp_matches(t, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(t AS DOUBLE) END AS value,
       CASE WHEN t IS NULL OR t = '' THEN 'empty'
            WHEN regexp_matches(t, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 'ok'
            ELSE 'invalid' END AS status
FROM trimmed
"""
)

VALIDATE_PAYLOADS_SQL = """
WITH checked AS (
  SELECT 'squad_payloads' AS source, request_id, league_id, manager_id, period, CAST(NULL AS BIGINT) AS page,
         snapshot_seq, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_exists(body, '$.active_chip')
           AND json_type(body, '$.entry_history') = 'OBJECT' AND json_type(body, '$.picks') = 'ARRAY'
           AND coalesce(list_bool_and(list_transform(json_extract(body, '$.picks[*]'),
                                lambda p: json_exists(p, '$.element') AND json_exists(p, '$.multiplier'))), true) END AS ok
  FROM squad_payloads
  UNION ALL
  SELECT 'league_pages', NULL, league_id, NULL, NULL, page, snapshot_seq, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.standings.results') = 'ARRAY' END
  FROM league_pages
  UNION ALL
  SELECT 'live_payloads', NULL, NULL, NULL, period, NULL, snapshot_seq, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.elements') = 'ARRAY' END
  FROM live_payloads
  UNION ALL
  SELECT 'bootstrap_payloads', NULL, NULL, NULL, NULL, NULL, snapshot_seq, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
           AND json_type(body, '$.elements') = 'ARRAY' AND json_type(body, '$.teams') = 'ARRAY' END
  FROM bootstrap_payloads
  UNION ALL
  SELECT 'fixture_payloads', NULL, NULL, NULL, period, NULL, snapshot_seq, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END
  FROM fixture_payloads
)
SELECT source, CAST(request_id AS BIGINT) AS request_id, CAST(league_id AS BIGINT) AS league_id,
       CAST(manager_id AS BIGINT) AS manager_id, CAST(period AS BIGINT) AS period, page, snapshot_seq,
       CASE WHEN json_valid(body) THEN 'wrong_shape' ELSE 'not_json' END AS reason
FROM checked WHERE NOT coalesce(ok, false)
"""

# Picks with their slots, players' scores, and squads that last.
_DECISION_CTES = """
, slots AS (
  SELECT manager_id, period, chip, unnest(picks) AS p FROM (
    SELECT manager_id, period, json_extract_string(body, '$.active_chip') AS chip,
           from_json(json_extract(body, '$.picks'), '[{"element":"BIGINT","position":"BIGINT","multiplier":"BIGINT"}]') AS picks
    FROM current_squads WHERE period IN (SELECT period FROM released))
),
lasting AS (SELECT DISTINCT manager_id, period, chip FROM slots WHERE coalesce(chip, '') <> 'freehit'),
scores AS (SELECT period, id, sum(total_points) AS score FROM pg GROUP BY ALL)
"""

PLAYER_SPELLS_SQL = _with(
    _DECISION_CTES
    + """
, timeline AS (SELECT *, row_number() OVER (PARTITION BY manager_id ORDER BY period) AS n FROM lasting),
held AS (
  SELECT manager_id, period, n, p.element AS element, sum(p.multiplier) AS times
  FROM slots JOIN timeline USING (manager_id, period) WHERE p.element IS NOT NULL GROUP BY ALL
),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY manager_id, element ORDER BY n) AS run FROM held)
SELECT r.manager_id, element, min(r.period) AS first_period, max(r.period) AS last_period, count(*) AS gameweeks,
       CAST(coalesce(sum(score), 0) AS BIGINT) AS player_points,
       CAST(coalesce(sum(score * times), 0) AS BIGINT) AS counted_points,
       max(n) = (SELECT max(n) FROM timeline t WHERE t.manager_id = r.manager_id) AS still_held
FROM runs r LEFT JOIN scores s ON s.period = r.period AND s.id = r.element
GROUP BY r.manager_id, element, run
"""
)

CHIP_RETURNS_SQL = _with(
    _DECISION_CTES
    + """
, played AS (
  SELECT manager_id, period, chip,
         CASE WHEN chip IN ('wildcard', 'freehit')
              THEN (SELECT max(l.period) FROM lasting l WHERE l.manager_id = perf.manager_id AND l.period < perf.period)
              ELSE period END AS plain
  FROM perf WHERE chip IS NOT NULL
),
with_it AS (
  SELECT s.manager_id, s.period, CAST(sum(coalesce(score, 0) * coalesce(p.multiplier, 0)) AS BIGINT) AS v
  FROM slots s LEFT JOIN scores c ON c.period = s.period AND c.id = p.element GROUP BY ALL
),
without_it AS (
  SELECT y.manager_id, y.period,
         CAST(sum(coalesce(score, 0) * CASE WHEN s.chip = 'bboost' AND p.position >= 12 THEN 0
                                            ELSE coalesce(CASE WHEN p.multiplier > 2 THEN 2 ELSE p.multiplier END, 0) END) AS BIGINT) AS v
  FROM played y JOIN slots s ON s.manager_id = y.manager_id AND s.period = y.plain
  LEFT JOIN scores c ON c.period = y.period AND c.id = p.element GROUP BY ALL
)
SELECT y.manager_id, y.period, y.chip, w.v AS with_chip, o.v AS without_chip, w.v - o.v AS chip_points
FROM played y LEFT JOIN with_it w USING (manager_id, period) LEFT JOIN without_it o USING (manager_id, period)
"""
)

BEST_TRANSFER_SQL = _with(
    _DECISION_CTES
    + """
, prices AS (
  SELECT p.id AS id, p.now_cost AS cost
  FROM (SELECT unnest(from_json(json_extract(body, '$.elements'), '[{"id":"BIGINT","now_cost":"BIGINT"}]')) AS p FROM boot_current)
),
players AS (
  SELECT DISTINCT pg.period, pg.id, pg.total_points, people.position, people.full_name, cost
  FROM pg JOIN people ON people.id = pg.id JOIN prices ON prices.id = pg.id
  WHERE people.position BETWEEN 1 AND 4 AND pg.total_points IS NOT NULL
),
swaps AS (
  SELECT s.manager_id, s.period, o.id AS out_id, o.full_name AS out_name, i.id AS in_id, i.full_name AS in_name,
         (i.total_points - o.total_points) * s.p.multiplier AS gain
  FROM slots s JOIN players o ON o.period = s.period AND o.id = s.p.element
  JOIN perf f ON f.manager_id = s.manager_id AND f.period = s.period
  JOIN players i ON i.period = s.period AND i.position = o.position
       AND i.total_points > o.total_points AND i.cost <= o.cost + coalesce(f.bank, 0)
  WHERE s.p.multiplier > 0
    AND NOT EXISTS (FROM slots h WHERE h.manager_id = s.manager_id AND h.period = s.period AND h.p.element = i.id)
)
SELECT * EXCLUDE (n) FROM (
  SELECT *, row_number() OVER (PARTITION BY manager_id, period ORDER BY gain DESC, out_id, in_id) AS n FROM swaps
) WHERE n = 1
"""
)

RANK_MOVERS_SQL = _with(
    """
, ranks AS (
  SELECT m.league_id, m.manager_id, p.event AS period,
         rank() OVER (PARTITION BY m.league_id, p.event ORDER BY p.total_points DESC NULLS LAST, m.manager_id) AS r
  FROM members m JOIN perf p USING (manager_id)
)
SELECT n.league_id, n.manager_id, n.period, n.r AS rank, b.r AS previous_rank, b.r - n.r AS places_gained
FROM ranks n JOIN last_released ON n.period = g
LEFT JOIN ranks b ON b.league_id = n.league_id AND b.manager_id = n.manager_id AND b.period = g - 1
"""
)

PLAYER_GAMEWEEK_AS_OF_SQL = _with(
    """
, lists AS (
  SELECT DISTINCT ON (snapshot_seq) * FROM bootstrap_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.elements') = 'ARRAY' AND json_type(body, '$.teams') = 'ARRAY'
),
times AS (
  SELECT period, min(fetched_at) AS t FROM live_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.elements') = 'ARRAY' GROUP BY period
),
held AS (
  SELECT period, coalesce(
    (SELECT snapshot_seq FROM lists WHERE fetched_at <= t ORDER BY fetched_at DESC, snapshot_seq DESC LIMIT 1),
    (SELECT snapshot_seq FROM lists ORDER BY fetched_at, snapshot_seq LIMIT 1)) AS snapshot_seq
  FROM times
),
listed AS (
  SELECT snapshot_seq, unnest(from_json(json_extract(body, '$.elements'),
    '[{"id":"BIGINT","first_name":"VARCHAR","second_name":"VARCHAR","team":"BIGINT","element_type":"BIGINT"}]')) AS e FROM lists
),
clubs_then AS (SELECT snapshot_seq, unnest(from_json(json_extract(body, '$.teams'), '[{"id":"BIGINT","name":"VARCHAR"}]')) AS c FROM lists)
SELECT pg.id, pg.gameweek, pg.total_points, l.e.first_name || ' ' || l.e.second_name AS full_name, l.e.team AS team_id,
       k.c.name AS team_name, l.e.element_type AS position, h.snapshot_seq
FROM pg JOIN held h ON h.period = pg.period
LEFT JOIN listed l ON l.snapshot_seq = h.snapshot_seq AND l.e.id = pg.id
LEFT JOIN clubs_then k ON k.snapshot_seq = h.snapshot_seq AND k.c.id = l.e.team
"""
)

LIVE_STANDINGS_SQL = _with(
    """
, every_squad AS (
  SELECT * FROM valid_squads QUALIFY row_number() OVER (PARTITION BY manager_id, period ORDER BY snapshot_seq DESC, request_id DESC) = 1
),
scores AS (
  SELECT period, e.id AS id, sum(e.stats.total_points) AS score FROM (
    SELECT period, unnest(from_json(json_extract(body, '$.elements'), '[{"id":"BIGINT","stats":{"total_points":"BIGINT"}}]')) AS e FROM live_current)
  GROUP BY ALL
),
live AS (
  SELECT manager_id, period, sum(coalesce(score, 0) * coalesce(p.multiplier, 0)) AS v FROM (
    SELECT manager_id, period, unnest(from_json(json_extract(body, '$.picks'), '[{"element":"BIGINT","multiplier":"BIGINT"}]')) AS p FROM every_squad)
  LEFT JOIN scores USING (period) WHERE scores.id = p.element GROUP BY ALL
),
totals AS (
  SELECT m.league_id, q.manager_id, q.period, CAST(coalesce(v, 0) AS BIGINT) AS live_points,
         CAST(TRY_CAST(json_extract_string(q.body, '$.entry_history.total_points') AS BIGINT)
              - TRY_CAST(json_extract_string(q.body, '$.entry_history.points') AS BIGINT) + coalesce(v, 0) AS BIGINT) AS live_total
  FROM members m JOIN every_squad q USING (manager_id) LEFT JOIN live USING (manager_id, period)
  WHERE q.period IN (SELECT period FROM live_current)
)
SELECT *, rank() OVER (PARTITION BY league_id, period ORDER BY live_total DESC NULLS LAST, manager_id) AS live_rank FROM totals
"""
)

# Query name -> reference SQL.
REFERENCE_SQL = {
    "ready_gameweeks": READY_GAMEWEEKS_SQL,
    "current_squads": CURRENT_SQUADS_SQL,
    "manager_gameweek_performance": MANAGER_GAMEWEEK_PERFORMANCE_SQL,
    "league_members": LEAGUE_MEMBERS_SQL,
    "player_gameweek": PLAYER_GAMEWEEK_SQL,
    "manager_gameweek": MANAGER_GAMEWEEK_SQL,
    "manager_rank": MANAGER_RANK_SQL,
    "chip_usage": CHIP_USAGE_SQL,
    "transfers": TRANSFERS_SQL,
    "points_on_bench": POINTS_ON_BENCH_SQL,
    "summary_stats": SUMMARY_STATS_SQL,
    "missing_payloads": MISSING_PAYLOADS_SQL,
    "request_paths": REQUEST_PATHS_SQL,
    "chip_player_count": CHIP_PLAYER_COUNT_SQL,
    "captain_picks": CAPTAIN_PICKS_SQL,
    "best_team_totals": BEST_TEAM_TOTALS_SQL,
    "lineup_diff": LINEUP_DIFF_SQL,
    "players": PLAYERS_SQL,
    "teams": TEAMS_SQL,
    "player_stats": PLAYER_STATS_SQL,
    "picks": PICKS_SQL,
    "manager_history": MANAGER_HISTORY_SQL,
    "fixtures": FIXTURES_SQL,
    "gameweek_completed": GAMEWEEK_COMPLETED_SQL,
    "players_in": PLAYERS_IN_SQL,
    "players_out": PLAYERS_OUT_SQL,
    "chip_share_by_chip": CHIP_SHARE_BY_CHIP_SQL,
    "player_snapshots": PLAYER_SNAPSHOTS_SQL,
    "best_eleven": BEST_ELEVEN_SQL,
    "parse_metrics": PARSE_METRICS_SQL,
    "validate_payloads": VALIDATE_PAYLOADS_SQL,
    "player_spells": PLAYER_SPELLS_SQL,
    "chip_returns": CHIP_RETURNS_SQL,
    "best_transfer": BEST_TRANSFER_SQL,
    "rank_movers": RANK_MOVERS_SQL,
    "player_gameweek_as_of": PLAYER_GAMEWEEK_AS_OF_SQL,
    "live_standings": LIVE_STANDINGS_SQL,
}
