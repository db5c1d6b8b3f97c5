"""DuckDB statements of what the jobs return, written independently of the Spark
code and used by the tests to check it.

Each statement reads the input tables as views named ``ais_raw``, ``ais_pings``,
``ais_files`` and ``study_areas``. They compare every pair of pings directly
(no grid), order rows with the same ping order the jobs use, and keep times as
UTC. The fragments below are shared common table expressions.
"""

from __future__ import annotations

R_NM = "3440.065"
R_M = "6371000.0"


def _hav(lat1: str, lon1: str, lat2: str, lon2: str, radius: str) -> str:
    h = (f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * pow(sin(radians({lon2} - {lon1}) / 2), 2))")
    return f"(2 * {radius} * asin(sqrt(CASE WHEN {h} > 1 AND NOT isnan({h}) THEN 1.0 ELSE {h} END)))"


_NUM = r"'^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'"
_SPECIAL = r"'^[+-]?(NaN|Infinity|inf)$'"


def _num(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, {_NUM}) OR regexp_matches({c}, {_SPECIAL}) "
            f"THEN TRY_CAST({c} AS DOUBLE) END")


_TS = (r"CASE WHEN regexp_matches(msg_time, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$') "
       r"THEN try_strptime(msg_time, '%d/%m/%Y %H:%M:%S') END")

TYPED = f"""typed AS (
  SELECT {_TS} AS ts, mmsi, {_num('latitude')} AS lat, {_num('longitude')} AS lon,
         nav_status, mobile_type, {_num('sog')} AS sog, name, ship_type,
         CAST(epoch({_TS}) AS BIGINT) AS epoch_s, source_file
  FROM ais_raw)"""

RULE_SQL = {
    "time": "ts IS NOT NULL",
    "position": "lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180",
    "radius": f"lat IS NOT NULL AND lon IS NOT NULL AND {_hav('lat', 'lon', '55.225', '14.245', R_NM)} <= 50.0",
    "mmsi": "mmsi IS NOT NULL AND mmsi NOT IN ('000000000', '111111111', '123456789')",
    "status": "nav_status IS NOT NULL AND nav_status = 'Under way using engine'",
    "transponder": "mobile_type IS NOT NULL AND mobile_type IN ('Class A', 'Class B')",
    "ship_type": "ship_type IS NOT NULL AND ship_type NOT IN ('Tug', 'Dredging', 'Law enforcement', 'SAR', 'Pilot')",
    "speed": "sog IS NOT NULL AND sog > 0",
}
RULE_ORDER = ("time", "position", "radius", "mmsi", "status", "transponder", "ship_type", "speed")
ALL_RULES = " AND ".join(f"COALESCE({RULE_SQL[r]}, false)" for r in RULE_ORDER)
PING_COLS = "ts, mmsi, lat, lon, nav_status, mobile_type, sog, name, ship_type, epoch_s"
ORDER = "epoch_s ASC NULLS LAST, lat ASC NULLS LAST, lon ASC NULLS LAST, sog ASC NULLS LAST, name ASC NULLS LAST"
P_ORDER = ("p.epoch_s ASC NULLS LAST, p.lat ASC NULLS LAST, p.lon ASC NULLS LAST, p.sog ASC NULLS LAST, "
           "p.name ASC NULLS LAST")
TIEBREAK = "ts ASC NULLS LAST, nav_status ASC NULLS LAST, mobile_type ASC NULLS LAST, ship_type ASC NULLS LAST"


def rule_query(rule: str) -> str:
    return f"WITH {TYPED} SELECT {PING_COLS} FROM typed WHERE COALESCE({RULE_SQL[rule]}, false)"


TYPED_PINGS = f"WITH {TYPED} SELECT {PING_COLS} FROM typed"
INGEST_FEED = f"WITH {TYPED} SELECT {PING_COLS} FROM typed WHERE {ALL_RULES}"

_FIRST_FAIL = "CASE " + " ".join(
    f"WHEN NOT COALESCE({RULE_SQL[r]}, false) THEN '{r}'" for r in RULE_ORDER) + " END"

REJECTED_ROWS = f"""WITH v AS (
  SELECT r.*, {_TS} AS ts, {_num('r.latitude')} AS lat, {_num('r.longitude')} AS lon, {_num('r.sog')} AS sog_v
  FROM ais_raw r)
SELECT msg_time, mobile_type, mmsi, latitude, longitude, nav_status, rot, sog, cog, heading, imo,
       callsign, name, ship_type, cargo_type, width, length, pos_fixing, draught, destination, eta,
       data_source, source_file, rule
FROM (SELECT *, {_FIRST_FAIL.replace('sog IS NOT NULL AND sog > 0', 'sog_v IS NOT NULL AND sog_v > 0')} AS rule FROM v)
WHERE rule IS NOT NULL"""

INGEST_FUNNEL = f"""WITH {TYPED}, tagged AS (SELECT {_FIRST_FAIL} AS rule FROM typed),
stages AS (
  SELECT * FROM (VALUES (0, 'raw'), (1, 'time'), (2, 'position'), (3, 'radius'), (4, 'mmsi'),
                        (5, 'status'), (6, 'transponder'), (7, 'ship_type'), (8, 'speed')) s(stage_no, stage)),
dropped AS (SELECT rule, count(*) AS n FROM tagged GROUP BY rule)
SELECT CAST(s.stage_no AS BIGINT) AS stage_no, s.stage,
       CAST((SELECT count(*) FROM tagged) - COALESCE((SELECT sum(d.n) FROM dropped d JOIN stages s2
              ON d.rule = s2.stage WHERE s2.stage_no <= s.stage_no), 0) AS BIGINT) AS rows_left,
       CAST(COALESCE((SELECT d.n FROM dropped d WHERE d.rule = s.stage), 0) AS BIGINT) AS rows_dropped
FROM stages s"""

# -- tracks over staged pings ----------------------------------------------------------

PINGS = f"pings AS (SELECT {PING_COLS} FROM ais_pings)"

_SEG_COLS = f"""*, lag(epoch_s) OVER w AS prev_epoch_s, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon"""


def segments_cte(src: str, name: str = "seg") -> str:
    return f"""{name}0 AS (SELECT {_SEG_COLS} FROM {src} WINDOW w AS (PARTITION BY mmsi ORDER BY {ORDER})),
{name} AS (SELECT *, epoch_s - prev_epoch_s AS gap_s,
       {_hav('prev_lat', 'prev_lon', 'lat', 'lon', R_NM)} AS seg_nm,
       CASE WHEN epoch_s - prev_epoch_s > 0
            THEN {_hav('prev_lat', 'prev_lon', 'lat', 'lon', R_NM)} / ((epoch_s - prev_epoch_s) / 3600.0)
            ELSE 0.0 END AS implied_kn
  FROM {name}0)"""


_JUMP = "(prev_epoch_s IS NOT NULL AND gap_s > 0 AND implied_kn > 60.0)"
SEG_COLS = f"{PING_COLS}, prev_epoch_s, prev_lat, prev_lon, gap_s, seg_nm, implied_kn"

TRACK_SEGMENTS = f"WITH {PINGS}, {segments_cte('pings')} SELECT {SEG_COLS} FROM seg"
JUMP_FREE_PINGS = f"WITH {PINGS}, {segments_cte('pings')} SELECT {PING_COLS} FROM seg WHERE NOT COALESCE({_JUMP}, false)"
GPS_JUMPS = f"WITH {PINGS}, {segments_cte('pings')} SELECT {SEG_COLS} FROM seg WHERE COALESCE({_JUMP}, false)"

EXTENT = """extent AS (SELECT mmsi, max(lat) - min(lat) AS lat_spread, max(lon) - min(lon) AS lon_spread,
                         count(*) AS pings FROM {src} GROUP BY mmsi)"""
_MOVING = "(lat_spread >= 0.005 OR lon_spread >= 0.005)"
TRACK_EXTENT = f"WITH {PINGS}, {EXTENT.format(src='pings')} SELECT * FROM extent"
MOVING_VESSELS = f"WITH {PINGS}, {EXTENT.format(src='pings')} SELECT * FROM extent WHERE {_MOVING}"
STATIONARY_VESSELS = f"WITH {PINGS}, {EXTENT.format(src='pings')} SELECT * FROM extent WHERE NOT {_MOVING}"
MOVING_VESSEL_PINGS = (f"WITH {PINGS}, {EXTENT.format(src='pings')} SELECT {PING_COLS} FROM pings "
                       f"WHERE mmsi IN (SELECT mmsi FROM extent WHERE {_MOVING})")

CLEANED = f"""{PINGS}, {segments_cte('pings')},
jf AS (SELECT {PING_COLS} FROM seg WHERE NOT COALESCE({_JUMP}, false)),
{EXTENT.format(src='jf')},
cleaned AS (SELECT * FROM jf WHERE mmsi IN (SELECT mmsi FROM extent WHERE {_MOVING}))"""

CLEANED_PINGS = f"WITH {CLEANED} SELECT * FROM cleaned"

DISTANCE_TO_CENTRE = f"""WITH {PINGS} SELECT mmsi, epoch_s,
  {_hav('lat', 'lon', '55.225', '14.245', R_NM)} AS dist_nm,
  {_hav('lat', 'lon', '55.225', '14.245', R_M)} AS dist_m FROM pings"""

DOWN = f"""down AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, CAST(floor(epoch_s / 60.0) AS BIGINT) AS bucket,
         row_number() OVER (PARTITION BY mmsi, CAST(floor(epoch_s / 60.0) AS BIGINT) ORDER BY {ORDER}, {TIEBREAK}) AS rn
  FROM cleaned) WHERE rn = 1)"""

DOWNSAMPLED_PINGS = f"WITH {CLEANED}, {DOWN} SELECT * FROM down"
GRIDDED_PINGS = f"""WITH {CLEANED} SELECT *, CAST(floor(lat / 0.05) AS BIGINT) AS lat_cell,
  CAST(floor(lon / 0.05) AS BIGINT) AS lon_cell, CAST(floor(epoch_s / 60.0) AS BIGINT) AS bucket FROM cleaned"""

VESSEL_DAY_TRACKS = f"""WITH {CLEANED}, d AS (
  SELECT *, CAST(to_timestamp(epoch_s) AT TIME ZONE 'UTC' AS DATE) AS day FROM cleaned),
s AS (SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon FROM d
      WINDOW w AS (PARTITION BY mmsi, day ORDER BY {ORDER}))
SELECT mmsi, day, count(*) AS pings, min(epoch_s) AS first_s, max(epoch_s) AS last_s,
       COALESCE(sum({_hav('plat', 'plon', 'lat', 'lon', R_NM)}), 0.0) AS sailed_nm
FROM s GROUP BY mmsi, day"""

# -- detection -------------------------------------------------------------------------

_SIDE = "a.mmsi AS mmsi_a, a.name AS name_a, a.lat AS lat_a, a.lon AS lon_a, a.epoch_s AS ts_a, " \
        "b.mmsi AS mmsi_b, b.name AS name_b, b.lat AS lat_b, b.lon AS lon_b, b.epoch_s AS ts_b"
ENC_COLS = "mmsi_a, name_a, lat_a, lon_a, ts_a, mmsi_b, name_b, lat_b, lon_b, ts_b"


def encounters_cte(bucket_rule: str, limit: str = "100.0", name: str = "enc") -> str:
    return f"""{name} AS (
  SELECT {_SIDE}, {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon', R_M)} AS dist_m
  FROM down a JOIN down b ON a.mmsi < b.mmsi AND b.bucket BETWEEN a.bucket - 1 AND a.bucket + 1
  WHERE {bucket_rule} AND {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon', R_M)} <= {limit})"""


SYM = "true"
ONE = "(a.bucket - b.bucket) IN (0, 1)"


def closest_cte(src: str = "enc", name: str = "closest") -> str:
    return f"""{name} AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY dist_m, ts_a, ts_b) AS rn FROM {src})
  WHERE rn = 1)"""


def _cand(rule: str) -> str:
    return f"""WITH {CLEANED}, {DOWN}, g AS (
  SELECT *, CAST(floor(lat / 0.05) AS BIGINT) AS lc, CAST(floor(lon / 0.05) AS BIGINT) AS nc FROM down)
SELECT {_SIDE} FROM g a JOIN g b ON a.mmsi < b.mmsi AND b.bucket BETWEEN a.bucket - 1 AND a.bucket + 1
WHERE {rule} AND abs(a.lc - b.lc) <= 1
  AND (((a.nc - b.nc) % 7200 + 7200) % 7200 IN (0, 1, 7199))"""


CANDIDATE_PAIRS = _cand(SYM)
CANDIDATE_PAIRS_ONE_SIDED = _cand(ONE)

NEIGHBOUR_CELLS = f"""WITH {CLEANED}, {DOWN}, o AS (SELECT * FROM range(-1, 2) t(x))
SELECT mmsi, epoch_s, lat, lon, dl.x AS d_lat, dn.x AS d_lon, dt.x AS d_t,
       CAST(floor(lat / 0.05) AS BIGINT) + dl.x AS adj_lat_cell,
       ((CAST(floor(lon / 0.05) AS BIGINT) + dn.x) % 7200 + 7200) % 7200 AS adj_lon_cell,
       bucket + dt.x AS adj_bucket
FROM down, o dl, o dn, o dt"""

CLOSE_ENCOUNTERS = f"WITH {CLEANED}, {DOWN}, {encounters_cte(SYM)} SELECT * FROM enc"
CLOSE_ENCOUNTERS_ONE_SIDED = f"WITH {CLEANED}, {DOWN}, {encounters_cte(ONE)} SELECT * FROM enc"
CLOSEST_APPROACH = f"WITH {CLEANED}, {DOWN}, {encounters_cte(SYM)}, {closest_cte()} SELECT * FROM closest"
CLOSEST_APPROACH_ONE_SIDED = (f"WITH {CLEANED}, {DOWN}, {encounters_cte(ONE)}, {closest_cte()} "
                              f"SELECT * FROM closest")

_EVENTS = f"{CLEANED}, {DOWN}, {encounters_cte(SYM)}, {closest_cte()}"

MOVERS = """movers AS (
  SELECT c.*, greatest(ts_a, ts_b) AS event_s,
    CAST((EXISTS (SELECT 1 FROM cleaned p WHERE p.mmsi = c.mmsi_a AND p.epoch_s > greatest(c.ts_a, c.ts_b) AND p.sog > 0))
       AS BIGINT)
  + CAST((EXISTS (SELECT 1 FROM cleaned p WHERE p.mmsi = c.mmsi_b AND p.epoch_s > greatest(c.ts_a, c.ts_b) AND p.sog > 0))
       AS BIGINT) AS movers
  FROM closest c)"""

SUSPECTED = """suspected AS (
  SELECT CAST(row_number() OVER (ORDER BY dist_m, mmsi_a, mmsi_b) AS BIGINT) AS rank, * EXCLUDE (event_s, movers)
  FROM movers WHERE movers < 2)"""

VESSEL_ENCOUNTER_COUNTS = f"""WITH {_EVENTS}, s AS (
  SELECT mmsi_a AS mmsi, mmsi_b AS other, dist_m FROM closest UNION ALL
  SELECT mmsi_b, mmsi_a, dist_m FROM closest)
SELECT mmsi, count(DISTINCT other) AS partners, min(dist_m) AS closest_m FROM s GROUP BY mmsi"""

EVENT_PARTIES = f"""WITH {_EVENTS}
SELECT mmsi_a, mmsi_b, 'A' AS side, mmsi_a AS mmsi, greatest(ts_a, ts_b) AS event_s FROM closest
UNION ALL SELECT mmsi_a, mmsi_b, 'B', mmsi_b, greatest(ts_a, ts_b) FROM closest"""

POST_EVENT_MOVERS = f"WITH {_EVENTS}, {MOVERS} SELECT mmsi_a, mmsi_b, event_s, movers FROM movers"
NEAR_MISSES = f"WITH {_EVENTS}, {MOVERS} SELECT * EXCLUDE (event_s, movers) FROM movers WHERE movers = 2"
EVENT_COUNT = f"""WITH {_EVENTS}, {MOVERS}
SELECT count(*) AS events, count(*) FILTER (WHERE movers < 2) AS suspected,
       count(*) FILTER (WHERE movers = 2) AS near_misses FROM movers"""
STAGED_SUSPECTED_COLLISIONS = f"WITH {_EVENTS}, {MOVERS}, {SUSPECTED} SELECT * FROM suspected"
TOP_EVENT = (f"WITH {_EVENTS}, {MOVERS}, {SUSPECTED} SELECT *, (lat_a + lat_b) / 2 AS mid_lat, "
             f"(lon_a + lon_b) / 2 AS mid_lon FROM suspected WHERE rank = 1")
EVENT_LOCATIONS = (f"WITH {_EVENTS}, {MOVERS}, {SUSPECTED} SELECT mmsi_a, mmsi_b, (lat_a + lat_b) / 2 AS mid_lat, "
                   f"(lon_a + lon_b) / 2 AS mid_lon, greatest(ts_a, ts_b) AS event_s, dist_m FROM suspected")
EVENTS_BY_DAY = f"""WITH {_EVENTS}, {MOVERS}
SELECT CAST(to_timestamp(event_s) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE movers < 2) AS suspected, count(*) FILTER (WHERE movers = 2) AS near_misses
FROM movers GROUP BY 1"""
ENCOUNTER_HOTSPOTS = f"""WITH {CLEANED}, {DOWN}, {encounters_cte(SYM)}
SELECT CAST(floor(lat_a / 0.05) AS BIGINT) AS lat_cell, CAST(floor(lon_a / 0.05) AS BIGINT) AS lon_cell,
       count(*) AS encounters, count(DISTINCT (mmsi_a, mmsi_b)) AS pairs FROM enc GROUP BY 1, 2"""
TOP_K_CLOSEST_PAIRS = f"""WITH {_EVENTS}
SELECT CAST(row_number() OVER (ORDER BY dist_m, mmsi_a, mmsi_b) AS BIGINT) AS rank, *
FROM closest ORDER BY dist_m, mmsi_a, mmsi_b LIMIT 10"""

EVENT_TRACKS = f"""WITH {_EVENTS}, {MOVERS}, {SUSPECTED}, sides AS (
  SELECT mmsi_a, mmsi_b, 'A' AS side, mmsi_a AS mmsi, ts_a FROM suspected UNION ALL
  SELECT mmsi_a, mmsi_b, 'B', mmsi_b, ts_a FROM suspected)
SELECT s.mmsi_a, s.mmsi_b, s.side,
       CAST(row_number() OVER (PARTITION BY s.mmsi_a, s.mmsi_b, s.side ORDER BY {P_ORDER}) AS BIGINT) AS seq,
       p.epoch_s, p.lat, p.lon, p.ts
FROM sides s JOIN cleaned p ON p.mmsi = s.mmsi AND p.epoch_s BETWEEN s.ts_a - 600 AND s.ts_a + 600"""

THRESHOLD_SWEEP = f"""WITH {CLEANED}, {DOWN}, {encounters_cte(SYM, '200.0', 'enc200')},
lims AS (SELECT * FROM (VALUES (25), (50), (100), (200)) t(limit_m)),
enc AS (SELECT l.limit_m, e.* FROM enc200 e JOIN lims l ON e.dist_m <= l.limit_m),
closest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY limit_m, mmsi_a, mmsi_b
            ORDER BY dist_m, ts_a, ts_b) AS rn FROM enc) WHERE rn = 1),
{MOVERS}
SELECT CAST(l.limit_m AS BIGINT) AS limit_m, count(m.mmsi_a) AS pairs,
       count(m.mmsi_a) FILTER (WHERE m.movers < 2) AS suspected,
       count(m.mmsi_a) FILTER (WHERE m.movers = 2) AS near_misses
FROM lims l LEFT JOIN movers m ON m.limit_m = l.limit_m GROUP BY l.limit_m"""

# -- profiles --------------------------------------------------------------------------

_FILE_DATE = "strptime(regexp_extract(source_file, '(\\d{8})', 1), '%Y%m%d')::DATE"
_TS_DATE = "CAST(to_timestamp(epoch_s) AT TIME ZONE 'UTC' AS DATE)"

DAILY_FEED_SUMMARY = f"""WITH {TYPED}, t AS (SELECT *, {ALL_RULES} AS ok FROM typed)
SELECT source_file, count(*) AS raw_rows, count(*) FILTER (WHERE ok) AS accepted_rows,
       count(DISTINCT mmsi) FILTER (WHERE ok) AS vessels,
       count(*) FILTER (WHERE epoch_s IS NOT NULL AND {_TS_DATE} < {_FILE_DATE}) AS late_rows,
       min(ts) FILTER (WHERE ok) AS first_ts, max(ts) FILTER (WHERE ok) AS last_ts
FROM t GROUP BY source_file"""

LATE_ROWS = f"""WITH {TYPED}
SELECT source_file, mmsi, ts, CAST({_FILE_DATE} - {_TS_DATE} AS BIGINT) AS days_late FROM typed
WHERE epoch_s IS NOT NULL AND {_TS_DATE} < {_FILE_DATE}"""

_RAW_COLS = ("msg_time, mobile_type, mmsi, latitude, longitude, nav_status, rot, sog, cog, heading, imo, "
             "callsign, name, ship_type, cargo_type, width, length, pos_fixing, draught, destination, eta, "
             "data_source, source_file")
REPEATED_RAW_ROWS = f"SELECT {_RAW_COLS}, count(*) AS copies FROM ais_raw GROUP BY ALL HAVING count(*) >= 2"
RAW_CATEGORY_COUNTS = """
SELECT 'mobile_type' AS field, mobile_type AS value, count(*) AS rows FROM ais_raw GROUP BY 2 UNION ALL
SELECT 'nav_status', nav_status, count(*) FROM ais_raw GROUP BY 2 UNION ALL
SELECT 'ship_type', ship_type, count(*) FROM ais_raw GROUP BY 2"""
BUSIEST_VESSELS = """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, mmsi) AS BIGINT) AS rank, mmsi,
  count(*) AS rows, count(*) / (SELECT count(*) FROM ais_raw) AS share
FROM ais_raw WHERE mmsi IS NOT NULL GROUP BY mmsi ORDER BY rank LIMIT 20"""
STAGED_REPEAT_DAYS = f"""WITH d AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, * FROM ais_pings),
g AS (SELECT day, count(*) AS n FROM d
       GROUP BY day, ts, mmsi, lat, lon, nav_status, mobile_type, sog, name, ship_type, epoch_s)
SELECT day, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS repeats
FROM g GROUP BY day"""
CELL_TRAFFIC_DENSITY = f"""WITH {CLEANED}, {DOWN}, g AS (
  SELECT CAST(floor(lat / 0.05) AS BIGINT) AS lat_cell, CAST(floor(lon / 0.05) AS BIGINT) AS lon_cell, * FROM down),
m AS (SELECT lat_cell, lon_cell, bucket, count(*) AS n FROM g GROUP BY ALL)
SELECT lat_cell, lon_cell, (SELECT count(DISTINCT mmsi) FROM g WHERE g.lat_cell = m.lat_cell AND g.lon_cell = m.lon_cell) AS vessels,
       sum(n)::BIGINT AS pings, max(n) AS busiest_minute FROM m GROUP BY lat_cell, lon_cell"""
AREA_PING_COUNTS = f"""WITH {TYPED}, t AS (SELECT * FROM typed WHERE COALESCE({RULE_SQL['time']}, false)
  AND COALESCE({RULE_SQL['position']}, false))
SELECT a.area_id, a.area_name, count(t.lat) AS pings, count(DISTINCT t.mmsi) AS vessels
FROM study_areas a LEFT JOIN t ON {_hav('t.lat', 't.lon', 'a.centre_lat', 'a.centre_lon', R_NM)} <= a.radius_nm
GROUP BY a.area_id, a.area_name"""

# -- whole job from the raw feed ---------------------------------------------------------

_RAW_CLEANED = CLEANED.replace(f"{PINGS}", f"{TYPED}, pings AS (SELECT {PING_COLS} FROM typed WHERE {ALL_RULES})")
SUSPECTED_COLLISIONS = (f"WITH {_RAW_CLEANED}, {DOWN}, {encounters_cte(SYM)}, {closest_cte()}, {MOVERS}, "
                        f"{SUSPECTED} SELECT * FROM suspected")
SUSPECTED_COLLISIONS_ONE_SIDED = (f"WITH {_RAW_CLEANED}, {DOWN}, {encounters_cte(ONE)}, {closest_cte()}, "
                                  f"{MOVERS}, {SUSPECTED} SELECT * FROM suspected")
TOP_EVENT_TRACKS = f"""WITH {_RAW_CLEANED}, {DOWN}, {encounters_cte(SYM)}, {closest_cte()}, {MOVERS}, {SUSPECTED},
top AS (SELECT * FROM suspected WHERE rank = 1),
sides AS (SELECT 'A' AS side, mmsi_a AS mmsi, ts_a FROM top UNION ALL SELECT 'B', mmsi_b, ts_a FROM top)
SELECT s.side, CAST(row_number() OVER (PARTITION BY s.side ORDER BY {P_ORDER}) AS BIGINT) AS seq,
       p.mmsi, p.epoch_s, p.lat, p.lon, p.ts
FROM sides s JOIN cleaned p ON p.mmsi = s.mmsi AND p.epoch_s BETWEEN s.ts_a - 600 AND s.ts_a + 600"""

ENCOUNTER_EPISODES = f"""WITH {CLEANED}, {DOWN}, {encounters_cte(SYM)},
m AS (SELECT *, CAST(floor(greatest(ts_a, ts_b) / 60.0) AS BIGINT) AS mi FROM enc),
g AS (SELECT *, mi - lag(mi) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY mi, ts_a, ts_b) AS gap FROM m),
e AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 2 THEN 1 ELSE 0 END)
        OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY mi, ts_a, ts_b ROWS UNBOUNDED PRECEDING) AS episode FROM g)
SELECT mmsi_a, mmsi_b, CAST(episode AS BIGINT) AS episode, min(least(ts_a, ts_b)) AS start_s,
       max(greatest(ts_a, ts_b)) AS end_s, count(DISTINCT mi) AS minutes, count(*) AS encounters,
       min(dist_m) AS closest_m
FROM e GROUP BY mmsi_a, mmsi_b, episode"""

SHARED_TRANSPONDERS = f"""WITH {PINGS}, {segments_cte('pings')}
SELECT mmsi, count(DISTINCT name) AS names, count(*) AS pings,
       count(*) FILTER (WHERE COALESCE({_JUMP}, false)) AS jumps,
       count(*) FILTER (WHERE COALESCE({_JUMP}, false)) / count(*) AS jump_share
FROM seg GROUP BY mmsi HAVING count(DISTINCT name) >= 2"""

# -- beyond the closest per-minute encounter -----------------------------------------------

_ALL_PINGS = f"pings AS (SELECT {PING_COLS} FROM ais_pings UNION ALL SELECT {PING_COLS} FROM world_pings)"


def _wrap(lon: str) -> str:
    """A longitude or a difference of two, in [-180, 180)."""
    return f"((({lon} + 180.0) % 360.0 + 360.0) % 360.0 - 180.0)"


INTERPOLATED_CLOSEST_APPROACH = f"""WITH {CLEANED.replace(PINGS, _ALL_PINGS)},
one AS (SELECT * EXCLUDE (rn) FROM (SELECT mmsi, epoch_s, lat, lon,
    row_number() OVER (PARTITION BY mmsi, epoch_s ORDER BY {ORDER}) AS rn FROM cleaned) WHERE rn = 1),
leg0 AS (SELECT *, lag(epoch_s) OVER w AS ps, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon FROM one
    WINDOW w AS (PARTITION BY mmsi ORDER BY epoch_s)),
leg AS (SELECT *, COALESCE(epoch_s - ps <= 120 AND {_hav('plat', 'plon', 'lat', 'lon', R_NM)} / ((epoch_s - ps) / 3600.0) <= 60.0, false) AS ok
    FROM leg0),
sec AS (SELECT mmsi, epoch_s AS s, lat, lon FROM leg UNION ALL
    SELECT mmsi, s, plat + (lat - plat) * (s - ps) / (epoch_s - ps), plon + {_wrap('lon - plon')} * (s - ps) / (epoch_s - ps)
    FROM (SELECT *, unnest(range(ps + 1, epoch_s)) AS s FROM leg WHERE ok)),
met AS (SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.s AS meet_s, a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b, b.lon AS lon_b,
    {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon', R_M)} AS dist_m FROM sec a JOIN sec b ON a.s = b.s AND a.mmsi < b.mmsi)
SELECT mmsi_a, mmsi_b, meet_s, lat_a, {_wrap('lon_a')} AS lon_a, lat_b, {_wrap('lon_b')} AS lon_b, dist_m
FROM (SELECT *, row_number() OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY dist_m, meet_s) AS rn FROM met WHERE dist_m <= 100.0) WHERE rn = 1"""

_COURSE_TYPED = TYPED.replace("source_file\n", f"source_file, {_num('cog')} AS cog\n")
_COURSE_CLEANED = _RAW_CLEANED.replace(TYPED, _COURSE_TYPED).replace(PING_COLS, f"{PING_COLS}, cog")
_EAST, _NORTH = "{0}.sog / 3600 * sin(radians({0}.cog))", "{0}.sog / 3600 * cos(radians({0}.cog))"
COLLISION_COURSE_ALERTS = f"""WITH {_COURSE_CLEANED}, {DOWN}, {encounters_cte(SYM)}, {closest_cte()},
known AS (SELECT *, CAST(floor(epoch_s / 60.0) AS BIGINT) AS minute FROM cleaned
    WHERE cog >= 0 AND cog < 360 AND NOT isnan(cog) AND NOT isnan(sog) AND sog < 102.3),
one AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY mmsi, minute ORDER BY {ORDER}, cog) AS rn FROM known) WHERE rn = 1),
rel AS (SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.minute,
    (b.lon - a.lon) * 60 * cos(radians((a.lat + b.lat) / 2)) + {_EAST.format('b')} * ((a.minute + 1) * 60 - b.epoch_s)
      - {_EAST.format('a')} * ((a.minute + 1) * 60 - a.epoch_s) AS x,
    (b.lat - a.lat) * 60 + {_NORTH.format('b')} * ((a.minute + 1) * 60 - b.epoch_s) - {_NORTH.format('a')} * ((a.minute + 1) * 60 - a.epoch_s) AS y,
    {_EAST.format('b')} - {_EAST.format('a')} AS vx, {_NORTH.format('b')} - {_NORTH.format('a')} AS vy
  FROM one a JOIN one b ON a.minute = b.minute AND a.mmsi < b.mmsi),
least_t AS (SELECT *, CASE WHEN vx * vx + vy * vy > 0 THEN greatest(0.0, least(600.0, -(x * vx + y * vy) / (vx * vx + vy * vy))) ELSE 0.0 END AS t FROM rel),
alert AS (SELECT mmsi_a, mmsi_b, count(*) AS alerts, min(minute) * 60 AS first_s FROM least_t
    WHERE sqrt(pow(x + vx * t, 2) + pow(y + vy * t, 2)) * 1852.0 <= 100.0 GROUP BY ALL)
SELECT a.*, greatest(c.ts_a, c.ts_b) AS met_s FROM alert a LEFT JOIN closest c ON a.mmsi_a = c.mmsi_a AND a.mmsi_b = c.mmsi_b"""

HIDDEN_COLLISIONS = f"""WITH {_RAW_CLEANED}, {DOWN}, {encounters_cte(SYM)}, {closest_cte()},
moved AS (SELECT mmsi, max(epoch_s) AS last_s FROM cleaned WHERE sog > 0 GROUP BY mmsi),
judged AS (SELECT e.*, NOT (COALESCE(a.last_s > greatest(ts_a, ts_b), false) AND COALESCE(b.last_s > greatest(ts_a, ts_b), false)) AS bad
    FROM enc e LEFT JOIN moved a ON a.mmsi = e.mmsi_a LEFT JOIN moved b ON b.mmsi = e.mmsi_b),
worst AS (SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY mmsi_a, mmsi_b) AS encounters FROM judged WHERE bad
    WINDOW w AS (PARTITION BY mmsi_a, mmsi_b ORDER BY dist_m, ts_a, ts_b))
SELECT w.mmsi_a, w.mmsi_b, w.ts_a, w.lat_a, w.lon_a, w.ts_b, w.lat_b, w.lon_b, w.dist_m, w.encounters, c.dist_m AS cleared_dist_m
FROM worst w JOIN closest c ON w.mmsi_a = c.mmsi_a AND w.mmsi_b = c.mmsi_b
JOIN judged j ON j.mmsi_a = c.mmsi_a AND j.mmsi_b = c.mmsi_b AND j.ts_a = c.ts_a AND j.ts_b = c.ts_b WHERE w.rn = 1 AND NOT j.bad"""


def _heard(rules: tuple[str, ...]) -> str:
    kept = " AND ".join(f"COALESCE({RULE_SQL[r]}, false)" for r in rules)
    return (f"heard AS (WITH {TYPED}, h AS (SELECT {PING_COLS} FROM typed WHERE {kept}), {segments_cte('h')} "
            f"SELECT {PING_COLS} FROM seg WHERE NOT COALESCE({_JUMP}, false))")


COLLISION_OUTCOMES = f"""WITH ev AS ({SUSPECTED_COLLISIONS}), {_heard(('time', 'position', 'mmsi'))},
party AS (SELECT mmsi_a, mmsi_b, 'A' AS side, mmsi_a AS mmsi, greatest(ts_a, ts_b) AS t FROM ev UNION ALL
    SELECT mmsi_a, mmsi_b, 'B', mmsi_b, greatest(ts_a, ts_b) FROM ev),
later AS (SELECT p.*, h.lat, h.lon, row_number() OVER (PARTITION BY p.mmsi_a, p.mmsi_b, p.side
    ORDER BY h.epoch_s DESC, h.lat DESC, h.lon DESC, h.sog DESC NULLS FIRST, h.name DESC NULLS FIRST) AS rn
  FROM party p JOIN heard h ON h.mmsi = p.mmsi AND h.epoch_s > p.t),
total AS (SELECT mmsi_a, mmsi_b, side, count(*) AS n, max(lat) - min(lat) AS dlat, max(lon) - min(lon) AS dlon,
    max({_hav('lat', 'lon', '55.225', '14.245', R_NM)}) FILTER (WHERE rn = 1) AS away FROM later GROUP BY ALL)
SELECT p.mmsi_a, p.mmsi_b, p.side, p.mmsi, CASE WHEN n IS NULL THEN 'silent' WHEN away > 50.0 THEN 'left'
    WHEN dlat < 0.005 AND dlon < 0.005 THEN 'stayed' ELSE 'moved' END AS outcome, COALESCE(n, 0) AS pings_after,
  (SELECT max(epoch_s) FROM heard) - (SELECT max(epoch_s) FROM heard h WHERE h.mmsi = p.mmsi) AS silent_s
FROM party p LEFT JOIN total t ON t.mmsi_a = p.mmsi_a AND t.mmsi_b = p.mmsi_b AND t.side = p.side"""

COLLISION_SCENE = f"""WITH ev AS ({SUSPECTED_COLLISIONS}), {_heard(('time', 'position', 'mmsi', 'transponder'))},
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mmsi, epoch_s ORDER BY {ORDER}) AS rn FROM heard) WHERE rn = 1),
e AS (SELECT mmsi_a, mmsi_b, greatest(ts_a, ts_b) AS t, (lat_a + lat_b) / 2 AS mid_lat, (lon_a + lon_b) / 2 AS mid_lon FROM ev),
near AS (SELECT e.*, o.mmsi, max(o.epoch_s) FILTER (WHERE o.epoch_s <= t) AS before_s, min(o.epoch_s) FILTER (WHERE o.epoch_s > t) AS after_s
    FROM e JOIN one o ON o.epoch_s BETWEEN t - 600 AND t + 600 GROUP BY ALL),
placed AS (SELECT n.*, CASE WHEN b.lat IS NULL THEN a.lat WHEN a.lat IS NULL THEN b.lat
      ELSE b.lat + (a.lat - b.lat) * ((t - before_s) / (after_s - before_s)) END AS lat,
    {_wrap('CASE WHEN b.lat IS NULL THEN a.lon WHEN a.lat IS NULL THEN b.lon ELSE b.lon + '
           + _wrap('a.lon - b.lon') + ' * ((t - before_s) / (after_s - before_s)) END')} AS lon
  FROM near n LEFT JOIN one b ON b.mmsi = n.mmsi AND b.epoch_s = before_s LEFT JOIN one a ON a.mmsi = n.mmsi AND a.epoch_s = after_s)
SELECT mmsi_a, mmsi_b, mmsi, lat, lon, {_hav('lat', 'lon', 'mid_lat', 'mid_lon', R_M)} AS dist_m, before_s, after_s FROM placed"""

_WITH_MONTH = CLEANED.replace(PINGS, f"{TYPED}, pings AS (SELECT {PING_COLS} FROM ais_pings UNION ALL SELECT {PING_COLS} FROM typed WHERE {ALL_RULES})")
MONTHLY_COLLISION_UPDATE = f"""WITH old AS ({STAGED_SUSPECTED_COLLISIONS}), upd AS (
  WITH {_WITH_MONTH}, {DOWN}, {encounters_cte(SYM)}, {closest_cte()}, {MOVERS}, {SUSPECTED} SELECT * FROM suspected)
SELECT COALESCE(u.mmsi_a, o.mmsi_a) AS mmsi_a, COALESCE(u.mmsi_b, o.mmsi_b) AS mmsi_b,
  CASE WHEN o.mmsi_a IS NULL THEN 'new' WHEN u.mmsi_a IS NULL THEN 'cleared' WHEN o.ts_a = u.ts_a AND o.ts_b = u.ts_b THEN 'kept'
    ELSE 'replaced' END AS change,
  COALESCE(u.ts_a, o.ts_a) AS ts_a, COALESCE(u.ts_b, o.ts_b) AS ts_b, COALESCE(u.dist_m, o.dist_m) AS dist_m
FROM old o FULL JOIN upd u ON o.mmsi_a = u.mmsi_a AND o.mmsi_b = u.mmsi_b"""

REPAIRED_HISTORY = f"SELECT DISTINCT {PING_COLS} FROM ais_pings"


def _usual(column: str, value: str) -> str:
    return (f"{column} AS (SELECT mmsi, v FROM (SELECT mmsi, v, row_number() OVER (PARTITION BY mmsi ORDER BY count(*) DESC, v) AS rn "
            f"FROM (SELECT mmsi, {value} AS v FROM ships) WHERE v IS NOT NULL GROUP BY mmsi, v) WHERE rn = 1)")


def _plain(c: str) -> str:
    text = f"rtrim(ltrim({c}, ' '), ' @')"
    return f"CASE WHEN lower({text}) NOT IN ('', 'unknown', 'undefined') THEN {text} END"


def _size(c: str) -> str:
    return f"CASE WHEN NOT isnan({_num(c)}) AND NOT isinf({_num(c)}) AND {_num(c)} > 0 THEN {_num(c)} END"


_REGISTER = {**{c: _plain(c) for c in ("name", "callsign", "imo", "ship_type")}, "length_m": _size("length"), "width_m": _size("width")}
VESSEL_REGISTER = f"""WITH ships AS (SELECT * FROM ais_raw WHERE {RULE_SQL['mmsi']} AND {RULE_SQL['transponder']}),
{', '.join(_usual(f'u_{c}', v) for c, v in _REGISTER.items())}
SELECT i.mmsi, {', '.join(f'u_{c}.v AS {c}' for c in _REGISTER)} FROM (SELECT DISTINCT mmsi FROM ships) i
{' '.join(f'LEFT JOIN u_{c} ON u_{c}.mmsi = i.mmsi' for c in _REGISTER)}"""
