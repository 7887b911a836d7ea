"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state, over
the raw tables registered as views under their own names. The tests run each
statement in DuckDB and compare it with the Spark job's rows.

Shared pieces are defined once and composed: the parsed polls, the flattened
line and vehicle entries, the registry join, the shift of a feed time and the
track steps.
"""

_SNAPSHOT_STRUCTURE = (
    '{"hr":"VARCHAR","data_extracao":"VARCHAR","l":[{"c":"VARCHAR","cl":"BIGINT","sl":"BIGINT",'
    '"lt0":"VARCHAR","lt1":"VARCHAR","qv":"BIGINT","vs":[{"p":"BIGINT","ta":"VARCHAR","py":"DOUBLE","px":"DOUBLE"}]}]}'
)


def shift_sql(col: str) -> str:
    """Shift of an H:M feed time, null when invalid."""
    h = f"CAST(split_part({col}, ':', 1) AS INTEGER)"
    return (f"CASE WHEN regexp_full_match({col}, '([01]?[0-9]|2[0-3]):[0-5]?[0-9]') THEN "
            f"CASE WHEN {h} < 6 THEN 'Madrugada' WHEN {h} < 12 THEN 'Manhã' "
            f"WHEN {h} < 18 THEN 'Tarde' ELSE 'Noite' END END")


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin(radians({lon2} - {lon1}) / 2), 2))")
    a = f"(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)"
    return f"(2 * 6371.0 * atan2(sqrt({a}), sqrt(1 - {a})))"


BASE_CTES = f"""
polls AS (
  SELECT extract_date, from_json(doc, '{_SNAPSHOT_STRUCTURE}') AS j
  FROM bronze_snapshots WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
line_rows AS (
  SELECT j.hr AS api_time, j.data_extracao AS data_extracao, unnest(j.l) AS ln FROM polls),
flat_lines AS (
  SELECT api_time, data_extracao, ln.c AS line_code, ln.cl AS line_id, ln.lt0 AS origin_sign,
         ln.lt1 AS destination_sign, ln.qv AS vehicle_count, ln.sl AS direction, ln.vs AS vs FROM line_rows),
vehicle_rows AS (
  SELECT data_extracao, api_time, line_code, direction, line_id, unnest(vs) AS v FROM flat_lines),
flat_vehicles AS (
  SELECT data_extracao, api_time, line_code, direction, line_id, v.p AS vehicle_id, v.ta AS captured_at,
         v.py AS latitude, v.px AS longitude FROM vehicle_rows),
reg AS (
  SELECT LINHA, CODIGO_AREA AS area_code, CONSOCIO AS consortium, EMPRESA AS company FROM line_registry),
activity AS (
  SELECT CAST(try_strptime(data_extracao, '%Y-%m-%d %H:%M') AS DATE) AS service_date,
         try_strptime(data_extracao, '%Y-%m-%d %H:%M') AS polled_at, api_time, line_code, line_id,
         origin_sign, destination_sign, vehicle_count, area_code, consortium, company
  FROM flat_lines JOIN reg ON line_code = LINHA),
positions AS (
  SELECT CAST(try_strptime(data_extracao, '%Y-%m-%d %H:%M') AS DATE) AS service_date,
         try_strptime(data_extracao, '%Y-%m-%d %H:%M') AS polled_at, api_time, line_code, line_id,
         direction, vehicle_id, captured_at, latitude, longitude, area_code, consortium, company
  FROM flat_vehicles JOIN reg ON line_code = LINHA),
track_points AS (
  SELECT *, {shift_sql('api_time')} AS shift FROM positions),
steps AS (
  SELECT vehicle_id, service_date, shift, polled_at, captured_at, line_code, line_id, latitude, longitude,
         area_code, consortium, company, row_number() OVER w AS seq,
         CASE WHEN row_number() OVER w = 1 THEN 0.0
              ELSE {haversine_sql('lag(latitude) OVER w', 'lag(longitude) OVER w', 'latitude', 'longitude')} END
           AS step_km
  FROM track_points
  WHERE vehicle_id IS NOT NULL AND service_date IS NOT NULL AND shift IS NOT NULL
  WINDOW w AS (PARTITION BY vehicle_id, service_date, shift
               ORDER BY polled_at NULLS FIRST, captured_at NULLS FIRST, line_id NULLS FIRST,
                        latitude NULLS FIRST, longitude NULLS FIRST, area_code NULLS FIRST,
                        consortium NULLS FIRST, company NULLS FIRST))
"""


def with_base(select: str) -> str:
    return f"WITH {BASE_CTES}\n{select}"


_REPORT = "service_date = DATE '2024-04-10' AND {shift} = 'Noite'".format(shift=shift_sql("api_time"))
_LINE = "line_code = '1000-10'"

FLATTEN_LINES_SQL = with_base(
    "SELECT api_time, data_extracao, line_code, line_id, origin_sign, destination_sign, vehicle_count FROM flat_lines")
FLATTEN_VEHICLES_SQL = with_base("SELECT * FROM flat_vehicles")
LINE_ACTIVITY_SQL = with_base("SELECT * FROM activity")
VEHICLE_POSITIONS_SQL = with_base("SELECT * FROM positions")

FLEET_BY_DATE_AREA_SQL = with_base(f"""
SELECT service_date, area_code, CAST(sum(vehicle_count) AS BIGINT) AS vehicles_in_operation
FROM activity WHERE {_REPORT} GROUP BY ALL""")
FLEET_BY_COMPANY_SQL = with_base(f"""
SELECT company, CAST(sum(vehicle_count) AS BIGINT) AS vehicles_in_operation
FROM activity WHERE {_REPORT} GROUP BY ALL""")
FLEET_BY_LINE_SQL = with_base(f"""
SELECT line_code, origin_sign, destination_sign, CAST(sum(vehicle_count) AS BIGINT) AS vehicles_in_operation
FROM activity WHERE {_REPORT} GROUP BY ALL""")
LINE_FLEET_BY_AREA_SQL = with_base(f"""
SELECT area_code, CAST(sum(vehicle_count) AS BIGINT) AS vehicles_in_operation
FROM activity WHERE {_REPORT} AND {_LINE} GROUP BY ALL""")
LINE_FLEET_BY_COMPANY_SQL = with_base(f"""
SELECT company, CAST(sum(vehicle_count) AS BIGINT) AS vehicles_in_operation
FROM activity WHERE {_REPORT} AND {_LINE} GROUP BY ALL""")
LINE_FLEET_BY_DATE_COMPANY_SQL = with_base(f"""
SELECT service_date, company, CAST(sum(vehicle_count) AS BIGINT) AS vehicles_in_operation
FROM activity WHERE {_REPORT} AND {_LINE} GROUP BY ALL""")
LINE_FLEET_BY_DATE_SQL = with_base(f"""
SELECT service_date, CAST(sum(vehicle_count) AS BIGINT) AS vehicles_in_operation
FROM activity WHERE {_REPORT} AND {_LINE} GROUP BY ALL""")
FLEET_BY_DATE_SHIFT_SQL = with_base(f"""
SELECT service_date, {shift_sql('api_time')} AS shift, CAST(sum(vehicle_count) AS BIGINT) AS vehicles_in_operation
FROM activity GROUP BY ALL""")
DISTINCT_DATES_SQL = with_base("SELECT DISTINCT service_date FROM activity WHERE service_date IS NOT NULL")
LATEST_DATE_SQL = with_base("SELECT max(service_date) AS service_date FROM activity")
ROW_COUNT_SQL = with_base("SELECT CAST(count(*) AS BIGINT) AS rows FROM activity")
DISTINCT_VEHICLES_SQL = with_base("SELECT DISTINCT vehicle_id FROM positions WHERE vehicle_id IS NOT NULL")
FILTER_TRACK_SQL = with_base(f"""
SELECT api_time, vehicle_id, line_id, line_code, latitude, longitude FROM positions
WHERE vehicle_id = 100001 AND {_REPORT}""")
POLLS_BY_SHIFT_SQL = with_base(f"""
SELECT CAST(try_strptime(j.data_extracao, '%Y-%m-%d %H:%M') AS DATE) AS service_date,
       {shift_sql('j.hr')} AS shift, CAST(count(*) AS BIGINT) AS polls,
       CAST(sum(coalesce(len(j.l), 0)) AS BIGINT) AS line_entries
FROM polls GROUP BY ALL""")
FLEET_ROLLUP_AREA_COMPANY_SQL = with_base("""
SELECT service_date, 'area_company' AS level, area_code, company, CAST(sum(vehicle_count) AS BIGINT) AS vehicles_in_operation
FROM activity WHERE service_date IS NOT NULL GROUP BY ALL
UNION ALL
SELECT service_date, 'area', area_code, NULL, CAST(sum(vehicle_count) AS BIGINT)
FROM activity WHERE service_date IS NOT NULL GROUP BY service_date, area_code
UNION ALL
SELECT service_date, 'date', NULL, NULL, CAST(sum(vehicle_count) AS BIGINT)
FROM activity WHERE service_date IS NOT NULL GROUP BY service_date""")
FLEET_PIVOT_SHIFT_SQL = with_base(f"""
SELECT service_date, area_code,
  CAST(sum(CASE WHEN s = 'Madrugada' THEN vehicle_count END) AS BIGINT) AS madrugada,
  CAST(sum(CASE WHEN s = 'Manhã' THEN vehicle_count END) AS BIGINT) AS manha,
  CAST(sum(CASE WHEN s = 'Tarde' THEN vehicle_count END) AS BIGINT) AS tarde,
  CAST(sum(CASE WHEN s = 'Noite' THEN vehicle_count END) AS BIGINT) AS noite
FROM (SELECT *, {shift_sql('api_time')} AS s FROM activity WHERE service_date IS NOT NULL) GROUP BY ALL""")
COMPANY_RANK_SQL = with_base(f"""
SELECT *, CAST(dense_rank() OVER (PARTITION BY service_date, shift ORDER BY observations DESC) AS INTEGER) AS rank
FROM (SELECT service_date, {shift_sql('api_time')} AS shift, company,
             CAST(coalesce(sum(vehicle_count), 0) AS BIGINT) AS observations
      FROM activity WHERE service_date IS NOT NULL AND company IS NOT NULL
        AND {shift_sql('api_time')} IS NOT NULL GROUP BY ALL)""")
TOP_LINES_BY_OBSERVATIONS_SQL = with_base("""
SELECT service_date, rank, line_code, observations FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY service_date ORDER BY observations DESC, line_code) AS INTEGER) AS rank
  FROM (SELECT service_date, line_code, CAST(coalesce(sum(vehicle_count), 0) AS BIGINT) AS observations
        FROM activity WHERE service_date IS NOT NULL AND line_code IS NOT NULL GROUP BY ALL))
WHERE rank <= 10""")
FLEET_DAY_OVER_DAY_SQL = with_base("""
SELECT area_code, service_date, observations,
       lag(service_date) OVER w AS previous_date, observations - lag(observations) OVER w AS change
FROM (SELECT area_code, service_date, CAST(coalesce(sum(vehicle_count), 0) AS BIGINT) AS observations
      FROM activity WHERE service_date IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY area_code ORDER BY service_date)""")
ROLLING_LINE_FLEET_SQL = with_base("""
SELECT line_code, polled_at, observations,
       CAST(count(*) OVER w AS BIGINT) AS polls_last_hour, avg(observations) OVER w AS avg_last_hour
FROM (SELECT line_code, polled_at, CAST(coalesce(sum(vehicle_count), 0) AS BIGINT) AS observations
      FROM activity WHERE line_code IS NOT NULL AND polled_at IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY line_code ORDER BY polled_at
             RANGE BETWEEN INTERVAL 3599 SECONDS PRECEDING AND CURRENT ROW)""")
PEAK_POLL_PER_AREA_SQL = with_base("""
SELECT service_date, area_code, arg_min(polled_at, (-obs, polled_at)) AS peak_polled_at, max(obs) AS peak_observations
FROM (SELECT service_date, area_code, polled_at, CAST(coalesce(sum(vehicle_count), 0) AS BIGINT) AS obs
      FROM activity WHERE service_date IS NOT NULL AND polled_at IS NOT NULL GROUP BY ALL)
GROUP BY ALL""")
LINE_SERVICE_SPAN_SQL = with_base("""
SELECT service_date, line_code, min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
       CAST(count(DISTINCT polled_at) AS BIGINT) AS polls
FROM activity WHERE vehicle_count > 0 AND service_date IS NOT NULL AND polled_at IS NOT NULL GROUP BY ALL""")
VEHICLES_IN_SERVICE_SQL = with_base(f"""
SELECT service_date, {shift_sql('api_time')} AS shift, line_code, CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles,
       CAST(count(*) AS BIGINT) AS observations
FROM positions GROUP BY ALL""")
POSITION_HEATMAP_SQL = with_base(f"""
SELECT service_date, {shift_sql('api_time')} AS shift, CAST(floor(latitude * 100) AS BIGINT) AS cell_lat,
       CAST(floor(longitude * 100) AS BIGINT) AS cell_lon, CAST(count(*) AS BIGINT) AS positions,
       CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles
FROM positions WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL""")
STEP_DISTANCE_SQL = with_base("""
SELECT vehicle_id, service_date, shift, CAST(seq AS BIGINT) AS seq, polled_at, captured_at, line_code,
       latitude, longitude, round(step_km, 9) AS step_km FROM steps""")
TRACK_DISTANCE_SQL = with_base("""
SELECT vehicle_id, service_date, shift, CAST(count(*) AS BIGINT) AS points,
       round(coalesce(sum(step_km), 0.0), 9) AS distance_km
FROM steps GROUP BY ALL""")
TRACK_LINE_SQL = with_base("SELECT vehicle_id, service_date, shift, line_code FROM steps WHERE seq = 1")
VEHICLE_DAILY_KM_SQL = with_base("""
SELECT vehicle_id, service_date, CAST(count(*) AS BIGINT) AS tracks, CAST(sum(points) AS BIGINT) AS points,
       round(sum(distance_km), 9) AS distance_km
FROM (SELECT vehicle_id, service_date, shift, count(*) AS points, coalesce(sum(step_km), 0.0) AS distance_km
      FROM steps GROUP BY ALL) GROUP BY ALL""")
COMPANY_KM_SQL = with_base("""
SELECT service_date, company, CAST(count(*) FILTER (WHERE seq > 1) AS BIGINT) AS steps,
       round(coalesce(sum(step_km), 0.0), 9) AS distance_km FROM steps GROUP BY ALL""")
MULTI_LINE_TRACKS_SQL = with_base("""
SELECT vehicle_id, service_date, shift, CAST(count(DISTINCT line_code) AS BIGINT) AS line_count,
       list_sort(list(DISTINCT line_code)) AS lines
FROM steps GROUP BY ALL HAVING count(DISTINCT line_code) >= 2""")
MAP_CENTER_SQL = with_base("""
SELECT vehicle_id, service_date, shift, arg_min(latitude, seq) AS latitude, arg_min(longitude, seq) AS longitude
FROM steps WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL""")
LATEST_VEHICLE_POSITION_SQL = with_base("""
SELECT vehicle_id, polled_at, captured_at, line_code, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY polled_at DESC NULLS LAST,
    captured_at DESC NULLS LAST, line_id DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS r
  FROM positions WHERE vehicle_id IS NOT NULL) WHERE r = 1""")
DEDUPE_POSITIONS_SQL = with_base("""
SELECT vehicle_id, captured_at, polled_at, line_code, latitude, longitude, reports FROM (
  SELECT *, row_number() OVER w AS r, CAST(count(*) OVER (PARTITION BY vehicle_id, captured_at) AS BIGINT) AS reports
  FROM positions WHERE vehicle_id IS NOT NULL AND captured_at IS NOT NULL
  WINDOW w AS (PARTITION BY vehicle_id, captured_at ORDER BY polled_at NULLS FIRST, line_id NULLS FIRST,
               latitude NULLS FIRST, longitude NULLS FIRST)) WHERE r = 1""")
REPORTED_VS_LISTED_SQL = with_base("""
SELECT data_extracao, line_code, line_id, direction, vehicle_count, CAST(coalesce(len(vs), 0) AS BIGINT) AS listed
FROM flat_lines WHERE vehicle_count IS NULL OR vehicle_count <> coalesce(len(vs), 0)""")
QUARANTINE_BAD_POSITIONS_SQL = with_base("""
SELECT * FROM (SELECT service_date, polled_at, vehicle_id, line_code, latitude, longitude,
  CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
       WHEN latitude = 0.0 AND longitude = 0.0 THEN 'zero'
       WHEN latitude NOT BETWEEN -24.1 AND -23.1 OR longitude NOT BETWEEN -47.2 AND -46.1 THEN 'outside' END AS reason
  FROM positions) WHERE reason IS NOT NULL""")
PENDING_ROUTES_SQL = """
SELECT route_id FROM gtfs_routes WHERE route_id NOT IN (SELECT LINHA FROM line_registry WHERE LINHA IS NOT NULL)"""
ROUTE_LOOKUP_SQL = """
SELECT route_id, route_long_name, route_color FROM gtfs_routes WHERE route_id = '1000-10'"""
LOAD_GTFS_SHAPES_SQL = """
SELECT shape_id,
  CASE WHEN regexp_full_match(shape_pt_lat, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(shape_pt_lat AS DOUBLE) END AS shape_pt_lat,
  CASE WHEN regexp_full_match(shape_pt_lon, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(shape_pt_lon AS DOUBLE) END AS shape_pt_lon,
  CASE WHEN regexp_full_match(shape_pt_sequence, '[+-]?[0-9]+') THEN TRY_CAST(shape_pt_sequence AS BIGINT) END AS shape_pt_sequence,
  CASE WHEN regexp_full_match(shape_dist_traveled, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(shape_dist_traveled AS DOUBLE) END AS shape_dist_traveled
FROM gtfs_shapes"""
ROUTE_GEOMETRY_SQL = f"""
WITH s AS ({LOAD_GTFS_SHAPES_SQL}),
pairs AS (SELECT DISTINCT route_id, shape_id FROM gtfs_trips WHERE shape_id IS NOT NULL)
SELECT route_id, shape_id, shape_pt_sequence, shape_pt_lat, shape_pt_lon FROM pairs JOIN s USING (shape_id)"""
SHAPE_SEGMENTS_SQL = f"""
WITH s AS ({LOAD_GTFS_SHAPES_SQL}),
pairs AS (SELECT DISTINCT route_id, shape_id FROM gtfs_trips WHERE shape_id IS NOT NULL),
v AS (SELECT DISTINCT route_id, shape_id, shape_pt_sequence, shape_pt_lat, shape_pt_lon
      FROM pairs JOIN s USING (shape_id)
      WHERE shape_pt_sequence IS NOT NULL AND shape_pt_lat IS NOT NULL AND shape_pt_lon IS NOT NULL),
o AS (SELECT *, row_number() OVER w AS seg, lead(shape_pt_sequence) OVER w AS to_sequence,
             lead(shape_pt_lat) OVER w AS to_lat, lead(shape_pt_lon) OVER w AS to_lon FROM v
      WINDOW w AS (PARTITION BY route_id, shape_id ORDER BY shape_pt_sequence, shape_pt_lat, shape_pt_lon))
SELECT route_id, shape_id, CAST(seg AS BIGINT) AS seg, shape_pt_sequence AS from_sequence, to_sequence,
       shape_pt_lat AS from_lat, shape_pt_lon AS from_lon, to_lat, to_lon FROM o WHERE to_sequence IS NOT NULL"""
ROUTE_LENGTH_SQL = f"""
WITH s AS ({LOAD_GTFS_SHAPES_SQL}),
v AS (SELECT DISTINCT shape_id, shape_pt_sequence, shape_pt_lat, shape_pt_lon FROM s
      WHERE shape_pt_sequence IS NOT NULL AND shape_pt_lat IS NOT NULL AND shape_pt_lon IS NOT NULL),
st AS (SELECT shape_id, {haversine_sql('lag(shape_pt_lat) OVER w', 'lag(shape_pt_lon) OVER w', 'shape_pt_lat', 'shape_pt_lon')} AS d
       FROM v WINDOW w AS (PARTITION BY shape_id ORDER BY shape_pt_sequence, shape_pt_lat, shape_pt_lon)),
agg AS (SELECT shape_id, CAST(count(*) AS BIGINT) AS vertices, coalesce(sum(d), 0.0) AS length_km FROM st GROUP BY ALL)
SELECT ids.shape_id, coalesce(vertices, 0) AS vertices, round(length_km, 9) AS length_km
FROM (SELECT DISTINCT shape_id FROM s) ids LEFT JOIN agg USING (shape_id)"""
REGISTRY_CONFLICTS_SQL = """
SELECT upper(trim(LINHA)) AS line_key, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT LINHA) AS BIGINT) AS spellings,
       CAST(count(DISTINCT (CODIGO_AREA, CONSOCIO, EMPRESA)) AS BIGINT) AS variants,
       list_sort(list(DISTINCT EMPRESA) FILTER (WHERE EMPRESA IS NOT NULL)) AS companies
FROM line_registry WHERE LINHA IS NOT NULL GROUP BY ALL HAVING count(*) >= 2 OR count(DISTINCT LINHA) >= 2"""
SCAN_SNAPSHOTS_SQL = """
SELECT extract_date, json_extract_string(d, '$.hr') AS hr, json_extract_string(d, '$.data_extracao') AS data_extracao,
  CAST(json_array_length(d, '$.l') AS INTEGER) AS line_count, CASE WHEN NOT ok THEN doc END AS corrupt_record
FROM (SELECT *, CASE WHEN ok THEN doc END AS d
      FROM (SELECT *, coalesce(json_valid(doc), false) AND coalesce(json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT', false) AS ok
            FROM bronze_snapshots))"""



def with_more(ctes: str, select: str) -> str:
    """Shared CTEs plus further ones, then the final select."""
    return f"WITH {BASE_CTES},\n{ctes}\n{select}"


_ORDER5 = ("polled_at NULLS FIRST, captured_at NULLS FIRST, line_id NULLS FIRST, latitude NULLS FIRST, "
           "longitude NULLS FIRST")

DAILY_KPIS_SQL = with_more("""
a AS (SELECT service_date, CAST(coalesce(sum(vehicle_count), 0) AS BIGINT) AS observations,
             CAST(count(*) AS BIGINT) AS activity_rows, CAST(count(DISTINCT line_code) AS BIGINT) AS lines
      FROM activity WHERE service_date IS NOT NULL GROUP BY ALL),
p AS (SELECT service_date, CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles, CAST(count(*) AS BIGINT) AS positions
      FROM positions WHERE service_date IS NOT NULL GROUP BY ALL),
k AS (SELECT service_date, sum(d) AS distance_km FROM
        (SELECT service_date, coalesce(sum(step_km), 0.0) AS d FROM steps GROUP BY vehicle_id, service_date, shift)
      GROUP BY ALL)""", """
SELECT coalesce(a.service_date, p.service_date) AS service_date, coalesce(observations, 0) AS observations,
       coalesce(activity_rows, 0) AS activity_rows, coalesce(lines, 0) AS lines, coalesce(vehicles, 0) AS vehicles,
       coalesce(positions, 0) AS positions, round(coalesce(k.distance_km, 0.0), 9) AS distance_km
FROM a FULL JOIN p ON a.service_date = p.service_date
LEFT JOIN k ON k.service_date = coalesce(a.service_date, p.service_date)""")

REGISTRY_COVERAGE_SQL = with_more("""
f AS (SELECT line_code, CAST(count(*) AS BIGINT) AS feed_rows, CAST(sum(vehicle_count) AS BIGINT) AS feed_vehicle_count
      FROM flat_lines WHERE line_code IS NOT NULL GROUP BY ALL),
r AS (SELECT LINHA AS line_code, CAST(count(*) AS BIGINT) AS registry_rows,
             CAST(count(DISTINCT (CODIGO_AREA, CONSOCIO, EMPRESA)) AS BIGINT) AS registry_variants
      FROM line_registry WHERE LINHA IS NOT NULL GROUP BY ALL)""", """
SELECT coalesce(f.line_code, r.line_code) AS line_code, coalesce(feed_rows, 0) AS feed_rows, feed_vehicle_count,
       coalesce(registry_rows, 0) AS registry_rows, coalesce(registry_variants, 0) AS registry_variants
FROM f FULL JOIN r ON f.line_code = r.line_code""")

TRACK_SESSIONS_SQL = with_more(f"""
o AS (SELECT vehicle_id, service_date, polled_at, latitude, longitude,
             lag(polled_at) OVER w AS prev_t, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon,
             row_number() OVER w AS rn
      FROM positions WHERE vehicle_id IS NOT NULL AND service_date IS NOT NULL AND polled_at IS NOT NULL
      WINDOW w AS (PARTITION BY vehicle_id, service_date ORDER BY {_ORDER5})),
n AS (SELECT *, CASE WHEN prev_t IS NULL OR date_diff('second', prev_t, polled_at) > 1800 THEN 1 ELSE 0 END AS new_s
      FROM o),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY vehicle_id, service_date ORDER BY rn
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM n)""", f"""
SELECT vehicle_id, service_date, CAST(session AS BIGINT) AS session, min(polled_at) AS start_at, max(polled_at) AS end_at,
       CAST(count(*) AS BIGINT) AS points,
       round(coalesce(sum(CASE WHEN new_s = 0 THEN {haversine_sql('plat', 'plon', 'latitude', 'longitude')} END), 0.0), 9) AS distance_km
FROM s GROUP BY ALL""")

VEHICLE_ASSIGNMENTS_SQL = with_more(f"""
o AS (SELECT vehicle_id, service_date, polled_at, line_code, row_number() OVER w AS rn,
             lag(line_code) OVER w AS prev_line
      FROM positions WHERE vehicle_id IS NOT NULL AND service_date IS NOT NULL
      WINDOW w AS (PARTITION BY vehicle_id, service_date ORDER BY {_ORDER5})),
r AS (SELECT *, sum(CASE WHEN rn = 1 OR prev_line IS DISTINCT FROM line_code THEN 1 ELSE 0 END)
                 OVER (PARTITION BY vehicle_id, service_date ORDER BY rn
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM o)""", """
SELECT vehicle_id, service_date, CAST(run AS BIGINT) AS run, any_value(line_code) AS line_code,
       arg_min(polled_at, rn) AS first_polled_at, arg_max(polled_at, rn) AS last_polled_at,
       CAST(count(*) AS BIGINT) AS points
FROM r GROUP BY ALL""")

SPEED_OUTLIERS_SQL = with_more(f"""
o AS (SELECT vehicle_id, service_date, shift, seq, step_km,
             epoch(try_strptime(captured_at, '%Y-%m-%dT%H:%M:%SZ')) AS cap
      FROM steps),
d AS (SELECT *, CAST(cap - lag(cap) OVER (PARTITION BY vehicle_id, service_date, shift ORDER BY seq) AS BIGINT) AS seconds
      FROM o)""", """
SELECT vehicle_id, service_date, shift, CAST(seq AS BIGINT) AS seq, round(step_km, 9) AS step_km, seconds,
       round(step_km / (seconds / 3600.0), 9) AS speed_kmh
FROM d WHERE seq > 1 AND step_km IS NOT NULL AND seconds > 0 AND step_km / (seconds / 3600.0) > 120""")

STALE_POSITIONS_SQL = with_more("""
a AS (SELECT service_date, polled_at, vehicle_id, line_code, captured_at,
             CAST(trunc(epoch(timezone('America/Sao_Paulo', polled_at))
                        - epoch(try_strptime(captured_at, '%Y-%m-%dT%H:%M:%SZ'))) AS BIGINT) AS age_seconds
      FROM positions)""", """
SELECT * FROM a WHERE age_seconds > 240""")

TRACK_ROUTE_SQL = with_base("""
SELECT s.vehicle_id, s.service_date, s.shift, s.line_code, r.route_id, r.route_long_name, r.route_color
FROM steps s LEFT JOIN gtfs_routes r ON r.route_id = s.line_code WHERE s.seq = 1""")

PARKED_VEHICLES_SQL = with_base("""
SELECT vehicle_id, service_date, shift, points, round(distance_km, 9) AS distance_km
FROM (SELECT vehicle_id, service_date, shift, CAST(count(*) AS BIGINT) AS points,
             coalesce(sum(step_km), 0.0) AS distance_km FROM steps GROUP BY ALL)
WHERE points >= 6 AND distance_km < 0.5""")

PREVIEW_POSITIONS_SQL = with_base("""
SELECT CAST(row_number() OVER w AS BIGINT) AS rank, polled_at, line_code, vehicle_id, captured_at, line_id, direction,
       latitude, longitude, area_code, consortium, company
FROM positions
WINDOW w AS (ORDER BY polled_at DESC NULLS LAST, line_code NULLS FIRST, vehicle_id NULLS FIRST,
             captured_at NULLS FIRST, line_id NULLS FIRST, direction NULLS FIRST, latitude NULLS FIRST,
             longitude NULLS FIRST, area_code NULLS FIRST, consortium NULLS FIRST, company NULLS FIRST)
QUALIFY rank <= 33""")

LINE_ACTIVITY_BY_FOLDER_SQL = LINE_ACTIVITY_SQL

WRITE_HIERARCHY_SQL = with_base(f"""
SELECT *, CAST(year(service_date) AS INTEGER) AS year, CAST(month(service_date) AS INTEGER) AS month,
       CAST(day(service_date) AS INTEGER) AS day, {shift_sql('api_time')} AS shift FROM activity""")

REPROCESS_LATE_DAY_SQL = with_base("""
SELECT * FROM activity WHERE service_date IN (
  SELECT DISTINCT CAST(try_strptime(j.data_extracao, '%Y-%m-%d %H:%M') AS DATE) FROM polls
  WHERE extract_date = '2024_04_10' AND j.data_extracao IS NOT NULL)""")

LATEST_POSITIONS_SQL = LATEST_VEHICLE_POSITION_SQL

FLEET_WINDOWS_SQL = with_base("""
SELECT time_bucket(INTERVAL 15 MINUTE, polled_at) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, polled_at) + INTERVAL 15 MINUTE AS window_end, line_code,
       CAST(coalesce(sum(vehicle_count), 0) AS BIGINT) AS observations, CAST(count(*) AS BIGINT) AS rows
FROM activity WHERE line_code IS NOT NULL AND polled_at IS NOT NULL GROUP BY ALL""")

DEDUPE_BRONZE_SQL = """
SELECT doc, min(extract_date) AS extract_date FROM bronze_snapshots GROUP BY doc"""

SHAPE_QUALITY_SQL = f"""
WITH t AS ({LOAD_GTFS_SHAPES_SQL}),
d AS (SELECT DISTINCT shape_id, shape_pt_lat, shape_pt_lon, shape_pt_sequence, shape_dist_traveled FROM gtfs_shapes),
dt AS (SELECT shape_id, CASE WHEN regexp_full_match(shape_pt_sequence, '[+-]?[0-9]+') THEN TRY_CAST(shape_pt_sequence AS BIGINT) END AS q FROM d),
sh AS (SELECT shape_id, count(*) AS shared_sequences FROM
         (SELECT shape_id, q FROM dt WHERE q IS NOT NULL GROUP BY ALL HAVING count(*) >= 2) GROUP BY ALL),
nd AS (SELECT shape_id, count(*) AS n FROM d GROUP BY ALL),
a AS (SELECT shape_id, count(*) AS rows,
             count(*) FILTER (WHERE shape_pt_lat IS NULL OR shape_pt_lon IS NULL) AS bad_coordinate_rows,
             count(*) FILTER (WHERE shape_pt_sequence IS NULL) AS bad_sequence_rows,
             min(shape_pt_sequence) AS min_sequence, max(shape_pt_sequence) AS max_sequence
      FROM t GROUP BY ALL)
SELECT a.shape_id, CAST(rows AS BIGINT) AS rows, CAST(rows - n AS BIGINT) AS repeated_rows,
       CAST(bad_coordinate_rows AS BIGINT) AS bad_coordinate_rows, CAST(bad_sequence_rows AS BIGINT) AS bad_sequence_rows,
       CAST(coalesce(shared_sequences, 0) AS BIGINT) AS shared_sequences, min_sequence, max_sequence
FROM a JOIN nd USING (shape_id) LEFT JOIN sh USING (shape_id)"""

MISSED_POLLS_SQL = """
WITH t AS (SELECT try_strptime(json_extract_string(doc, '$.data_extracao'), '%Y-%m-%d %H:%M') AS ts
           FROM (SELECT doc FROM bronze_snapshots WHERE json_valid(doc))
           WHERE json_type(doc) = 'OBJECT'),
c AS (SELECT DISTINCT CAST(ts AS DATE) AS service_date, time_bucket(INTERVAL 5 MINUTE, ts) AS slot FROM t WHERE ts IS NOT NULL),
b AS (SELECT service_date, min(slot) AS lo, max(slot) AS hi FROM c GROUP BY ALL),
e AS (SELECT service_date, unnest(generate_series(lo, hi, INTERVAL 5 MINUTE)) AS slot FROM b)
SELECT service_date, strftime(slot, '%H:%M') AS slot FROM e
WHERE (service_date, slot) NOT IN (SELECT (service_date, slot) FROM c)"""


SCAN_REGISTRY_SQL = "SELECT LINHA, CODIGO_AREA, CONSOCIO, EMPRESA FROM line_registry"
SCAN_GTFS_ROUTES_SQL = (
    "SELECT route_id, route_short_name, route_long_name, route_color, route_text_color FROM gtfs_routes")
SCAN_GTFS_TRIPS_SQL = "SELECT route_id, trip_id, shape_id FROM gtfs_trips"
SCAN_GTFS_SHAPES_SQL = f"""
SELECT shape_id, shape_pt_lat, shape_pt_lon, shape_pt_sequence FROM ({LOAD_GTFS_SHAPES_SQL})"""
DROP_HELPER_COLUMNS_SQL = SCAN_REGISTRY_SQL
JOIN_REGISTRY_SQL = with_base("""
SELECT api_time, data_extracao, line_code, line_id, origin_sign, destination_sign, vehicle_count,
       area_code, consortium, company FROM flat_lines JOIN reg ON line_code = LINHA""")
FILTER_ACTIVITY_SQL = with_base(f"""
SELECT area_code, consortium, company, {shift_sql('api_time')} AS shift, service_date, origin_sign, destination_sign,
       api_time, line_code, vehicle_count, line_id FROM activity WHERE {_REPORT}""")
FILTER_ACTIVITY_LINE_SQL = with_base(f"""
SELECT area_code, consortium, company, {shift_sql('api_time')} AS shift, service_date, origin_sign, destination_sign,
       api_time, line_code, vehicle_count, line_id FROM activity WHERE {_REPORT} AND {_LINE}""")
FLEET_TOTALS_SQL = with_base(f"""
SELECT service_date, area_code, company, CAST(sum(vehicle_count) AS BIGINT) AS vehicles_in_operation
FROM activity WHERE {_REPORT} GROUP BY ALL""")
SERVICE_DATE_SQL = """
SELECT json_extract_string(doc, '$.data_extracao') AS data_extracao,
       try_strptime(json_extract_string(doc, '$.data_extracao'), '%Y-%m-%d %H:%M') AS polled_at,
       CAST(try_strptime(json_extract_string(doc, '$.data_extracao'), '%Y-%m-%d %H:%M') AS DATE) AS service_date
FROM (SELECT doc FROM bronze_snapshots WHERE json_valid(doc)) WHERE json_type(doc) = 'OBJECT'"""
DAY_KEY_SQL = """
SELECT received_at, strftime(received_at AT TIME ZONE 'America/Sao_Paulo', '%Y_%m_%d') AS day_key FROM feed_payloads"""
SHIFT_OF_DAY_SQL = f"""
SELECT api_time, {shift_sql('api_time')} AS shift FROM (
  SELECT DISTINCT json_extract_string(doc, '$.hr') AS api_time
  FROM (SELECT doc FROM bronze_snapshots WHERE json_valid(doc)) WHERE json_type(doc) = 'OBJECT')"""

HAVERSINE_KM_SQL = f"""
SELECT route_id, shape_id, seg, round({haversine_sql('from_lat', 'from_lon', 'to_lat', 'to_lon')}, 9) AS segment_km
FROM ({SHAPE_SEGMENTS_SQL})"""
CAST_COORDINATES_SQL = f"""
SELECT shape_id, shape_pt_lat, shape_pt_lon FROM ({LOAD_GTFS_SHAPES_SQL})"""

LINE_HEADWAYS_SQL = with_base("""
, runs AS (
  SELECT *, lag(direction) OVER (PARTITION BY service_date, vehicle_id, line_code ORDER BY polled_at, direction) AS before
  FROM (SELECT DISTINCT service_date, vehicle_id, line_code, direction, polled_at FROM positions)
  WHERE service_date IS NOT NULL AND vehicle_id IS NOT NULL AND line_code IS NOT NULL AND direction IS NOT NULL),
departures AS (
  SELECT service_date, line_code, direction, CAST(date_diff('second', lag(polled_at) OVER (
           PARTITION BY service_date, line_code, direction ORDER BY polled_at), polled_at) AS DOUBLE) / 60 AS headway
  FROM runs WHERE before IS NULL OR before <> direction)
SELECT service_date, line_code, direction, count(*) AS departures, avg(headway) AS mean_headway, max(headway) AS max_headway,
       CASE WHEN sum(headway) > 0 THEN sum(headway * headway) / (2 * sum(headway)) END AS mean_wait
FROM departures GROUP BY ALL""")
LINE_OUTAGES_SQL = with_base("""
, entries AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, try_strptime(data_extracao, '%Y-%m-%d %H:%M')) AS slot, line_code, vehicle_count
  FROM flat_lines WHERE line_code IS NOT NULL),
slots AS (
  SELECT slot, CAST(slot AS DATE) AS day, row_number() OVER (ORDER BY slot) AS n
  FROM (SELECT DISTINCT slot FROM entries WHERE slot IS NOT NULL)),
running AS (SELECT DISTINCT slot, CAST(slot AS DATE) AS day, line_code FROM entries WHERE vehicle_count > 0 AND slot IS NOT NULL),
spans AS (SELECT day, line_code, min(slot) AS lo, max(slot) AS hi FROM running GROUP BY ALL),
idle AS (
  SELECT s.day, p.line_code, s.slot, s.n - row_number() OVER (PARTITION BY s.day, p.line_code ORDER BY s.slot) AS stretch
  FROM slots s JOIN spans p ON s.day = p.day AND s.slot BETWEEN p.lo AND p.hi
  WHERE NOT EXISTS (SELECT 1 FROM running r WHERE r.slot = s.slot AND r.line_code = p.line_code))
SELECT day AS service_date, line_code, min(slot) AS from_slot, max(slot) AS to_slot, count(*) AS slots
FROM idle GROUP BY day, line_code, stretch HAVING count(*) >= 2""")
LINE_SPEEDS_SQL = with_base(f"""
, points AS (
  SELECT vehicle_id, line_code, direction, TRY_CAST(captured_at AS TIMESTAMP) AS fix_at,
         min({{'lat': latitude, 'lon': longitude}}) AS p
  FROM positions WHERE vehicle_id IS NOT NULL AND line_code IS NOT NULL AND direction IS NOT NULL AND latitude IS NOT NULL
    AND longitude IS NOT NULL AND TRY_CAST(captured_at AS TIMESTAMP) IS NOT NULL
  GROUP BY ALL),
pairs AS (
  SELECT *, lag(fix_at) OVER w AS before, lag(p) OVER w AS q FROM points
  WINDOW w AS (PARTITION BY vehicle_id, line_code, direction ORDER BY fix_at)),
moves AS (
  SELECT line_code, direction, fix_at - INTERVAL 3 HOUR AS local_time, date_diff('microsecond', before, fix_at) / 3.6e9 AS hours,
         {haversine_sql('q.lat', 'q.lon', 'p.lat', 'p.lon')} AS km
  FROM pairs WHERE before IS NOT NULL)
SELECT CAST(local_time AS DATE) AS service_date, CAST(hour(local_time) AS INTEGER) AS hour, line_code, direction,
       count(*) AS steps, round(sum(km), 9) AS distance_km, round(sum(km) / sum(hours), 9) AS speed_kmh
FROM moves WHERE hours <= 0.25 AND km / hours <= 120 GROUP BY ALL""")
SCHEDULE_GAPS_SQL = with_base("""
SELECT 'line_without_route' AS problem, line_code AS id, count(*) AS rows FROM flat_lines
WHERE line_code IS NOT NULL AND line_code NOT IN (SELECT route_id FROM gtfs_routes) GROUP BY ALL
UNION ALL SELECT 'route_without_trips', route_id, 1 FROM gtfs_routes WHERE route_id NOT IN (SELECT route_id FROM gtfs_trips)
UNION ALL SELECT 'trips_without_route', route_id, count(*) FROM gtfs_trips
WHERE route_id NOT IN (SELECT route_id FROM gtfs_routes) GROUP BY ALL
UNION ALL SELECT 'trips_without_shape', route_id, count(*) FROM gtfs_trips WHERE shape_id IS NULL GROUP BY ALL
UNION ALL SELECT 'shape_without_points', shape_id, count(*) FROM gtfs_trips
WHERE shape_id IS NOT NULL AND shape_id NOT IN (SELECT shape_id FROM gtfs_shapes) GROUP BY ALL
UNION ALL SELECT 'unused_shape', shape_id, count(*) FROM gtfs_shapes
WHERE shape_id NOT IN (SELECT shape_id FROM gtfs_trips WHERE shape_id IS NOT NULL) GROUP BY ALL""")


ORACLE_SQL: dict[str, str] = {
    "flatten_lines": FLATTEN_LINES_SQL,
    "flatten_vehicles": FLATTEN_VEHICLES_SQL,
    "bronze_to_silver": LINE_ACTIVITY_SQL,
    "enrich_positions": VEHICLE_POSITIONS_SQL,
    "fleet_by_date_area": FLEET_BY_DATE_AREA_SQL,
    "fleet_by_company": FLEET_BY_COMPANY_SQL,
    "fleet_by_line": FLEET_BY_LINE_SQL,
    "line_fleet_by_area": LINE_FLEET_BY_AREA_SQL,
    "line_fleet_by_company": LINE_FLEET_BY_COMPANY_SQL,
    "line_fleet_by_date_company": LINE_FLEET_BY_DATE_COMPANY_SQL,
    "line_fleet_by_date": LINE_FLEET_BY_DATE_SQL,
    "fleet_by_date_shift": FLEET_BY_DATE_SHIFT_SQL,
    "distinct_dates": DISTINCT_DATES_SQL,
    "latest_date": LATEST_DATE_SQL,
    "row_count": ROW_COUNT_SQL,
    "distinct_vehicles": DISTINCT_VEHICLES_SQL,
    "filter_track": FILTER_TRACK_SQL,
    "polls_by_shift": POLLS_BY_SHIFT_SQL,
    "fleet_rollup_area_company": FLEET_ROLLUP_AREA_COMPANY_SQL,
    "fleet_pivot_shift": FLEET_PIVOT_SHIFT_SQL,
    "company_rank": COMPANY_RANK_SQL,
    "top_lines_by_observations": TOP_LINES_BY_OBSERVATIONS_SQL,
    "fleet_day_over_day": FLEET_DAY_OVER_DAY_SQL,
    "rolling_line_fleet": ROLLING_LINE_FLEET_SQL,
    "peak_poll_per_area": PEAK_POLL_PER_AREA_SQL,
    "line_service_span": LINE_SERVICE_SPAN_SQL,
    "vehicles_in_service": VEHICLES_IN_SERVICE_SQL,
    "position_heatmap": POSITION_HEATMAP_SQL,
    "step_distance": STEP_DISTANCE_SQL,
    "track_distance": TRACK_DISTANCE_SQL,
    "track_line": TRACK_LINE_SQL,
    "vehicle_daily_km": VEHICLE_DAILY_KM_SQL,
    "company_km": COMPANY_KM_SQL,
    "multi_line_tracks": MULTI_LINE_TRACKS_SQL,
    "map_center": MAP_CENTER_SQL,
    "latest_vehicle_position": LATEST_VEHICLE_POSITION_SQL,
    "dedupe_positions": DEDUPE_POSITIONS_SQL,
    "reported_vs_listed": REPORTED_VS_LISTED_SQL,
    "quarantine_bad_positions": QUARANTINE_BAD_POSITIONS_SQL,
    "pending_routes": PENDING_ROUTES_SQL,
    "route_lookup": ROUTE_LOOKUP_SQL,
    "load_gtfs_shapes": LOAD_GTFS_SHAPES_SQL,
    "route_geometry": ROUTE_GEOMETRY_SQL,
    "shape_segments": SHAPE_SEGMENTS_SQL,
    "route_length": ROUTE_LENGTH_SQL,
    "registry_conflicts": REGISTRY_CONFLICTS_SQL,
    "scan_snapshots": SCAN_SNAPSHOTS_SQL,
    "daily_kpis": DAILY_KPIS_SQL,
    "registry_coverage": REGISTRY_COVERAGE_SQL,
    "track_sessions": TRACK_SESSIONS_SQL,
    "vehicle_assignments": VEHICLE_ASSIGNMENTS_SQL,
    "speed_outliers": SPEED_OUTLIERS_SQL,
    "stale_positions": STALE_POSITIONS_SQL,
    "track_route": TRACK_ROUTE_SQL,
    "parked_vehicles": PARKED_VEHICLES_SQL,
    "preview_positions": PREVIEW_POSITIONS_SQL,
    "union_all": LINE_ACTIVITY_BY_FOLDER_SQL,
    "stream_silver": LINE_ACTIVITY_SQL,
    "write_hierarchy": WRITE_HIERARCHY_SQL,
    "reprocess_late_day": REPROCESS_LATE_DAY_SQL,
    "stream_latest_positions": LATEST_POSITIONS_SQL,
    "stream_fleet_windows": FLEET_WINDOWS_SQL,
    "dedupe_bronze": DEDUPE_BRONZE_SQL,
    "shape_quality": SHAPE_QUALITY_SQL,
    "missed_polls": MISSED_POLLS_SQL,
    "scan_registry": SCAN_REGISTRY_SQL,
    "scan_gtfs_routes": SCAN_GTFS_ROUTES_SQL,
    "scan_gtfs_trips": SCAN_GTFS_TRIPS_SQL,
    "scan_gtfs_shapes": SCAN_GTFS_SHAPES_SQL,
    "drop_helper_columns": DROP_HELPER_COLUMNS_SQL,
    "write_silver": LINE_ACTIVITY_SQL,
    "scan_silver": VEHICLE_POSITIONS_SQL,
    "enrich_activity": LINE_ACTIVITY_SQL,
    "join_registry": JOIN_REGISTRY_SQL,
    "filter_activity": FILTER_ACTIVITY_SQL,
    "filter_activity_line": FILTER_ACTIVITY_LINE_SQL,
    "fleet_totals": FLEET_TOTALS_SQL,
    "sort_positions": VEHICLE_POSITIONS_SQL,
    "service_date": SERVICE_DATE_SQL,
    "day_key": DAY_KEY_SQL,
    "shift_of_day": SHIFT_OF_DAY_SQL,
    "haversine_km": HAVERSINE_KM_SQL,
    "cast_coordinates": CAST_COORDINATES_SQL,
    "line_headways": LINE_HEADWAYS_SQL,
    "line_outages": LINE_OUTAGES_SQL,
    "line_speeds": LINE_SPEEDS_SQL,
    "schedule_gaps": SCHEDULE_GAPS_SQL,
}
