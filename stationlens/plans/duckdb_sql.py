"""Independent SQL formulations of the jobs, for DuckDB over the input tables.

Tests run these against views named after the input tables and compare the
results with the Spark plans. They state the same rules by other means
(window `lag` and a running sum for runs, `DISTINCT` and joins for the
latest landing), so a shared mistake is unlikely. Each constant is a complete
query named for what it computes.
"""

from __future__ import annotations

_MEASURES = ["temp", "tmax", "tmin", "rhum", "prcp", "snwd", "wspd", "wpgt", "pres", "tsun", "cldc"]


def _day(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"


def _measure(m: str) -> str:
    if m == "rhum":
        return f"TRY_CAST(trunc(TRY_CAST(trim({m}) AS DECIMAL(38,18))) AS INTEGER) AS {m}"
    return f"TRY_CAST(trim({m}) AS DECIMAL(10,2)) AS {m}"


_TYPED_SELECT = ", ".join(["station", f"{_day('time')} AS time", *[_measure(m) for m in _MEASURES]])
_M = ", ".join(_MEASURES)

# Common table expressions: typed lines, latest landing, curated rows, place links.
_BASE = f"""
latest_file AS (SELECT src_file, max(landed_at) AS landed_at FROM landed_obs GROUP BY src_file),
latest AS (SELECT l.* FROM landed_obs l JOIN latest_file f USING (src_file, landed_at)),
curated AS (SELECT DISTINCT {_TYPED_SELECT} FROM latest),
typed_all AS (SELECT src_file, line_no, landed_at, {_TYPED_SELECT} FROM landed_obs),
links AS (SELECT DISTINCT id AS station, TRY_CAST(trim(capital_id) AS BIGINT) AS capital_id FROM station_links),
cd AS (
  SELECT s.id AS capital_id, s.capital, c.station, c.time AS weather_date, {", ".join("c." + m for m in _MEASURES)}
  FROM curated c JOIN links l ON c.station = l.station JOIN capital_seed s ON s.id = l.capital_id
),
upserted AS (
  SELECT station, time, {_M}, landed_at AS updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY station, time
                                 ORDER BY landed_at DESC, src_file DESC, line_no DESC) AS rn
    FROM typed_all WHERE time IS NOT NULL) WHERE rn = 1
),
daily AS (
  SELECT s.id AS capital_id, s.capital, u.station, u.time AS weather_date, {", ".join("u." + m for m in _MEASURES)}
  FROM upserted u JOIN links l ON u.station = l.station JOIN capital_seed s ON s.id = l.capital_id
)
"""

_COND = {
    "sunny": "coalesce(tsun >= 300, false)",
    "foggy": "coalesce(rhum >= 95 AND coalesce(prcp, 0) <= 1 AND coalesce(wspd, 999) < 5, false)",
    "rainy": "coalesce(prcp > 0, false)",
    "dry": "coalesce(prcp = 0, false)",
    "snowy": "coalesce(snwd > 0, false)",
}


def _runs(source: str, key: str, day: str) -> str:
    """Runs of consecutive days per key, by lag and a running count of breaks."""
    return f"""
  SELECT {key}, min(d) AS start_date, max(d) AS end_date, CAST(max(d) - min(d) + 1 AS BIGINT) AS duration_days
  FROM (
    SELECT {key}, d, sum(brk) OVER (PARTITION BY {key} ORDER BY d ROWS UNBOUNDED PRECEDING) AS grp
    FROM (
      SELECT {key}, d, CASE WHEN lag(d) OVER (PARTITION BY {key} ORDER BY d) = d - 1 THEN 0 ELSE 1 END AS brk
      FROM (SELECT DISTINCT {key}, {day} AS d FROM {source} WHERE {day} IS NOT NULL) x
    ) y
  ) z GROUP BY {key}, grp"""


def _streaks(cond: str) -> str:
    return f"""WITH {_BASE}, q AS (SELECT * FROM cd WHERE {_COND[cond]})
SELECT capital, start_date, end_date, duration_days FROM ({_runs("q", "capital", "weather_date")})
ORDER BY duration_days DESC, capital, start_date LIMIT 10"""


READ_LANDED_OBSERVATIONS_SQL = f"WITH {_BASE} SELECT src_file, line_no, station, time, {_M} FROM latest"

TYPED_OBSERVATIONS_SQL = f"WITH {_BASE} SELECT * FROM typed_all"

CURATED_ROWS_SQL = f"WITH {_BASE} SELECT * FROM curated"

UPSERT_OBSERVATIONS_SQL = f"WITH {_BASE} SELECT * FROM upserted"

CAPITAL_DAYS_SQL = f"WITH {_BASE} SELECT * FROM cd"

DAY_CONDITIONS_SQL = f"""WITH {_BASE}
SELECT station, time, {", ".join(f"{v} AS {k}" for k, v in _COND.items())} FROM curated WHERE time IS NOT NULL"""

HOTTEST_DAYS_SQL = f"""WITH {_BASE}
SELECT weather_date, tmax, capital FROM cd
ORDER BY tmax DESC NULLS LAST, capital, weather_date NULLS LAST LIMIT 10"""

COLDEST_DAYS_SQL = f"""WITH {_BASE}
SELECT weather_date, tmin, capital FROM cd WHERE tmin IS NOT NULL
ORDER BY tmin, capital, weather_date NULLS LAST LIMIT 10"""

WETTEST_DAYS_SQL = f"""WITH {_BASE}
SELECT weather_date, prcp, capital FROM cd WHERE prcp IS NOT NULL
ORDER BY prcp DESC, capital, weather_date NULLS LAST LIMIT 10"""

SUNNY_STREAKS_SQL = _streaks("sunny")
FOGGY_STREAKS_SQL = _streaks("foggy")
RAINY_STREAKS_SQL = _streaks("rainy")
DRY_STREAKS_SQL = _streaks("dry")
SNOWY_STREAKS_SQL = _streaks("snowy")

FOGGIEST_PLACES_SQL = f"""WITH {_BASE}
SELECT capital, avg_rhum, foggy_days, total_precipitation, total_days, foggy_days_percentage FROM (
  SELECT capital,
         CAST(round(avg(rhum)) AS BIGINT) AS avg_rhum,
         count(DISTINCT CASE WHEN {_COND["foggy"]} THEN weather_date END) AS foggy_days,
         CAST(sum(prcp) AS DECIMAL(20,2)) AS total_precipitation,
         count(DISTINCT weather_date) AS total_days,
         round(CAST(count(DISTINCT CASE WHEN {_COND["foggy"]} THEN weather_date END) AS DOUBLE)
               / nullif(count(DISTINCT weather_date), 0) * 100, 1) AS foggy_days_percentage
  FROM cd WHERE rhum IS NOT NULL GROUP BY capital)
ORDER BY foggy_days_percentage DESC NULLS LAST, capital LIMIT 10"""

RAINIEST_PLACES_SQL = f"""WITH {_BASE}
SELECT capital, CAST(sum(prcp) AS DECIMAL(20,2)) AS total_precipitation, count(DISTINCT weather_date) AS total_days
FROM cd WHERE prcp > 0 GROUP BY capital ORDER BY total_precipitation DESC, capital LIMIT 10"""

SNOWIEST_PLACES_SQL = f"""WITH {_BASE}
SELECT capital, count(DISTINCT weather_date) AS snow_days FROM cd WHERE snwd > 0
GROUP BY capital ORDER BY snow_days DESC, capital LIMIT 10"""

STATION_CONTINUITY_SQL = f"""WITH {_BASE},
runs AS ({_runs("curated", "station", "time")}),
latest_run AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station ORDER BY end_date DESC) AS rn FROM runs) WHERE rn = 1)
SELECT s.capital, r.start_date, r.end_date, r.duration_days AS constantly_work_days
FROM latest_run r JOIN links l ON r.station = l.station JOIN capital_seed s ON s.id = l.capital_id
ORDER BY constantly_work_days DESC, capital, start_date"""

ALL_CONDITION_STREAKS_SQL = f"WITH {_BASE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS condition, * FROM ({_runs(f'(SELECT * FROM cd WHERE {_COND[c]})', 'capital', 'weather_date')})"
    for c in _COND
)

STATION_REPORTING_RUNS_SQL = f"""WITH {_BASE}
SELECT station, CAST(row_number() OVER (PARTITION BY station ORDER BY start_date) AS INTEGER) AS run_no,
       start_date, end_date, duration_days FROM ({_runs("curated", "station", "time")})"""

STATION_GAPS_SQL = f"""WITH {_BASE}, r AS ({_runs("curated", "station", "time")})
SELECT station, gap_start, gap_end, CAST(gap_end - gap_start + 1 AS BIGINT) AS gap_days FROM (
  SELECT station, end_date + 1 AS gap_start,
         lead(start_date) OVER (PARTITION BY station ORDER BY start_date) - 1 AS gap_end FROM r)
WHERE gap_end IS NOT NULL"""

STATION_COVERAGE_SQL = f"""WITH {_BASE}
SELECT station, min(time) AS first_day, max(time) AS last_day, count(DISTINCT time) AS reporting_days,
       CAST(max(time) - min(time) + 1 AS BIGINT) AS span_days,
       count(DISTINCT time) / (max(time) - min(time) + 1) AS coverage, count(*) AS rows
FROM curated GROUP BY station"""

MEASURE_COMPLETENESS_SQL = f"WITH {_BASE} " + " UNION ALL ".join(
    f"SELECT station, CAST(year(time) AS INTEGER) AS year, '{m}' AS measure, count(*) AS reporting_days, "
    f"count({m}) AS days_with_value, count({m}) / count(*) AS share FROM upserted GROUP BY station, year(time)"
    for m in _MEASURES
)

OBSERVATION_REVISIONS_SQL = f"""WITH {_BASE}
SELECT station, time, count(DISTINCT ({_M})) AS versions, count(DISTINCT landed_at) AS landings,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM typed_all WHERE time IS NOT NULL GROUP BY station, time HAVING count(DISTINCT ({_M})) >= 2"""

ORPHAN_OBSERVATIONS_SQL = f"""WITH {_BASE}
SELECT station, count(*) AS rows, min(time) AS first_day, max(time) AS last_day,
       station IN (SELECT id FROM station_catalog) AS in_catalog,
       (CASE WHEN length(station) >= 5 THEN station ELSE lpad(station, 5, '0') END) IN (SELECT id FROM station_links) AS padded_match
FROM curated WHERE station NOT IN (SELECT id FROM station_links) GROUP BY station"""

LANDING_INVENTORY_SQL = f"""WITH {_BASE},
per_landing AS (
  SELECT src_file, landed_at, count(*) AS lines, min({_day("time")}) AS first_day, max({_day("time")}) AS last_day,
         CASE WHEN count(DISTINCT station) = 1 THEN min(station) END AS station
  FROM landed_obs GROUP BY src_file, landed_at),
ranked AS (SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY landed_at DESC) AS rn,
                  count(*) OVER (PARTITION BY src_file) - 1 AS superseded FROM per_landing)
SELECT src_file, regexp_extract(src_file, 'output-(.+)-([0-9]+)-([0-9]+)\\.csv$', 1) AS slug,
       CAST(regexp_extract(src_file, 'output-(.+)-([0-9]+)-([0-9]+)\\.csv$', 2) AS INTEGER) AS y0,
       CAST(regexp_extract(src_file, 'output-(.+)-([0-9]+)-([0-9]+)\\.csv$', 3) AS INTEGER) AS y1,
       landed_at, lines, first_day, last_day, superseded, station
FROM ranked WHERE rn = 1"""

_ARCHIVE = ", ".join(
    ["station", "time"]
    + [f"CAST(trunc(rhum) AS INTEGER) AS rhum" if m == "rhum" else f"CAST({m} AS DECIMAL(10,2)) AS {m}" for m in _MEASURES]
)

ARCHIVE_RECONCILIATION_SQL = f"""WITH {_BASE}, a AS (SELECT {_ARCHIVE} FROM provider_daily),
j AS (SELECT coalesce(u.station, a.station) AS station, coalesce(u.time, a.time) AS time,
             u.station IS NOT NULL AS l, a.station IS NOT NULL AS r,
             list_filter([{", ".join(f"CASE WHEN u.{m} IS DISTINCT FROM a.{m} THEN '{m}' END" for m in _MEASURES)}], lambda x: x IS NOT NULL) AS ch
      FROM upserted u FULL JOIN a ON u.station = a.station AND u.time = a.time)
SELECT station, time, CASE WHEN NOT r THEN 'left_only' WHEN NOT l THEN 'right_only' ELSE 'differs' END AS status,
       CASE WHEN l AND r THEN ch ELSE [] END AS changed_columns
FROM j WHERE NOT (l AND r) OR len(ch) > 0"""

MONTHLY_CLIMATE_SQL = f"""WITH {_BASE}
SELECT capital_id, CAST(year(weather_date) AS INTEGER) AS year, CAST(month(weather_date) AS INTEGER) AS month,
       count(*) AS days, avg(tmax)::DOUBLE AS tmax_mean, avg(tmin)::DOUBLE AS tmin_mean,
       CAST(sum(prcp) AS DECIMAL(20,2)) AS prcp_total, count(*) FILTER (WHERE prcp > 0) AS rainy_days,
       count(*) FILTER (WHERE snwd > 0) AS snow_days, CAST(sum(tsun) AS DECIMAL(20,2)) AS sun_minutes
FROM daily GROUP BY ALL"""

YEARLY_CLIMATE_SQL = f"""WITH {_BASE}
SELECT capital_id, CAST(year(weather_date) AS INTEGER) AS year,
       count(*) AS days, avg(tmax)::DOUBLE AS tmax_mean, avg(tmin)::DOUBLE AS tmin_mean,
       CAST(sum(prcp) AS DECIMAL(20,2)) AS prcp_total, count(*) FILTER (WHERE prcp > 0) AS rainy_days,
       count(*) FILTER (WHERE snwd > 0) AS snow_days, count(*) FILTER (WHERE tmin < 0) AS frost_days,
       count(*) FILTER (WHERE tmax < 0) AS ice_days
FROM daily GROUP BY ALL"""

_NORMALS = """SELECT capital_id, CAST(month(weather_date) AS INTEGER) AS month, avg(tmax)::DOUBLE AS tmax_normal,
       avg(tmin)::DOUBLE AS tmin_normal, avg(prcp)::DOUBLE AS prcp_per_day, count(DISTINCT year(weather_date)) AS years
FROM daily WHERE weather_date BETWEEN DATE '1991-01-01' AND DATE '2020-12-31' GROUP BY ALL"""

CLIMATE_NORMALS_SQL = f"WITH {_BASE} {_NORMALS}"

RECORD_EXTREMES_PER_PLACE_SQL = f"""WITH {_BASE}
SELECT capital_id, max(tmax) AS record_high, arg_min(weather_date, (-tmax, weather_date)) FILTER (WHERE tmax IS NOT NULL) AS high_date,
       min(tmin) AS record_low, arg_min(weather_date, (tmin, weather_date)) FILTER (WHERE tmin IS NOT NULL) AS low_date
FROM daily GROUP BY capital_id"""

CALENDAR_DAY_RECORDS_SQL = f"""WITH {_BASE}
SELECT capital_id, CAST(month(weather_date) AS INTEGER) AS month, CAST(day(weather_date) AS INTEGER) AS day,
       max(tmax) AS record_high, CAST(min(year(weather_date)) FILTER (WHERE tmax = mx) AS INTEGER) AS high_year,
       min(tmin) AS record_low, CAST(min(year(weather_date)) FILTER (WHERE tmin = mn) AS INTEGER) AS low_year
FROM (SELECT *, max(tmax) OVER w AS mx, min(tmin) OVER w AS mn FROM daily
      WHERE tmax IS NOT NULL OR tmin IS NOT NULL
      WINDOW w AS (PARTITION BY capital_id, month(weather_date), day(weather_date)))
GROUP BY ALL"""

HEAT_WAVES_SQL = f"""WITH {_BASE}, hot AS (SELECT * FROM daily WHERE tmax >= 30),
r AS ({_runs("hot", "capital_id", "weather_date")})
SELECT r.capital_id, start_date, end_date, duration_days AS days,
       (SELECT max(tmax) FROM hot h WHERE h.capital_id = r.capital_id AND h.weather_date BETWEEN start_date AND end_date) AS peak_tmax
FROM r WHERE duration_days >= 3"""

DEGREE_DAYS_SQL = f"""WITH {_BASE}
SELECT capital_id, CAST(year(weather_date) AS INTEGER) AS year, CAST(month(weather_date) AS INTEGER) AS month,
       CAST(sum(greatest(0, 18 - temp)) AS DECIMAL(20,2)) AS hdd, CAST(sum(greatest(0, temp - 18)) AS DECIMAL(20,2)) AS cdd,
       count(*) AS days
FROM daily WHERE temp IS NOT NULL GROUP BY ALL"""

ROLLING_PRECIPITATION_SQL = f"""WITH {_BASE}
SELECT a.station, a.time, CAST(sum(b.prcp) AS DECIMAL(20,2)) AS prcp_7d, count(b.prcp) AS days_7d
FROM upserted a JOIN upserted b ON a.station = b.station AND b.time BETWEEN a.time - 6 AND a.time
GROUP BY a.station, a.time"""

FOG_SHARE_BY_MONTH_SQL = f"""WITH {_BASE}
SELECT capital_id, CAST(month(weather_date) AS INTEGER) AS month, count(*) AS humid_days,
       count(*) FILTER (WHERE {_COND["foggy"]}) AS foggy_days,
       round(CAST(count(*) FILTER (WHERE {_COND["foggy"]}) AS DOUBLE) / count(*) * 100, 1) AS percentage
FROM daily WHERE rhum IS NOT NULL GROUP BY ALL"""

HOTTEST_PLACE_PER_YEAR_SQL = f"""WITH {_BASE},
c AS (SELECT CAST(year(weather_date) AS INTEGER) AS year, capital_id, capital, avg(tmax)::DOUBLE AS mean_tmax, count(*) AS days
      FROM daily WHERE tmax IS NOT NULL GROUP BY ALL HAVING count(*) >= 300)
SELECT year, capital_id, capital, mean_tmax, days FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY mean_tmax DESC, capital_id) AS rn FROM c) WHERE rn = 1"""

PRESSURE_DROPS_SQL = f"""WITH {_BASE}
SELECT a.station, a.time, a.pres, b.pres AS prev_pres, CAST(b.pres - a.pres AS DECIMAL(11,2)) AS fall
FROM upserted a JOIN upserted b ON a.station = b.station AND b.time = a.time - 1
WHERE b.pres - a.pres >= 10"""

TEMPERATURE_ANOMALIES_SQL = f"""WITH {_BASE}, n AS ({_NORMALS})
SELECT d.capital_id, d.weather_date, d.tmax, n.tmax_normal AS normal, d.tmax::DOUBLE - n.tmax_normal AS anomaly
FROM daily d JOIN n ON d.capital_id = n.capital_id AND month(d.weather_date) = n.month
WHERE d.tmax IS NOT NULL AND abs(d.tmax::DOUBLE - n.tmax_normal) >= 10"""

SNOW_SEASONS_SQL = f"""WITH {_BASE}
SELECT capital_id, CAST(CASE WHEN month(weather_date) >= 7 THEN year(weather_date) ELSE year(weather_date) - 1 END AS INTEGER) AS season,
       min(weather_date) AS first_snow, max(weather_date) AS last_snow, count(*) AS snow_days
FROM daily WHERE snwd > 0 GROUP BY ALL"""

FROST_DATES_SQL = f"""WITH {_BASE}
SELECT capital_id, year, last_spring_frost, first_autumn_frost,
       CAST(first_autumn_frost - last_spring_frost - 1 AS INTEGER) AS frost_free_days FROM (
  SELECT capital_id, CAST(year(weather_date) AS INTEGER) AS year,
         max(weather_date) FILTER (WHERE tmin < 0 AND month(weather_date) <= 6) AS last_spring_frost,
         min(weather_date) FILTER (WHERE tmin < 0 AND month(weather_date) >= 7) AS first_autumn_frost
  FROM daily GROUP BY ALL)"""

FILL_SHORT_GAPS_SQL = f"""WITH {_BASE},
p AS (SELECT station, time AS a, lead(time) OVER w AS b, temp::DOUBLE AS t0, lead(temp) OVER w::DOUBLE AS t1,
             tmax::DOUBLE AS x0, lead(tmax) OVER w::DOUBLE AS x1, tmin::DOUBLE AS n0, lead(tmin) OVER w::DOUBLE AS n1
      FROM upserted WINDOW w AS (PARTITION BY station ORDER BY time))
SELECT station, a + CAST(k AS INTEGER) AS time, t0 + (t1 - t0) * k / (b - a) AS temp, x0 + (x1 - x0) * k / (b - a) AS tmax,
       n0 + (n1 - n0) * k / (b - a) AS tmin
FROM p, range(1, 4) r(k) WHERE b - a - 1 BETWEEN 1 AND 3 AND k < b - a"""

_HAV = """2 * 6371000.0 * asin(least(1, sqrt(pow(sin((radians(c.latitude) - radians(s.lat)) / 2), 2)
       + cos(radians(s.lat)) * cos(radians(c.latitude)) * pow(sin((radians(c.longitude) - radians(s.lon)) / 2), 2))))"""

_ALL_PAIRS = f"""pairs AS (SELECT s.id AS capital_id, c.id AS station, {_HAV} AS distance_m
  FROM capital_seed s, station_catalog c
  WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL AND c.latitude IS NOT NULL AND c.longitude IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY capital_id ORDER BY distance_m, station) AS rank FROM pairs)"""

NEAREST_STATIONS_SQL = f"WITH {_ALL_PAIRS} SELECT capital_id, station, distance_m FROM ranked WHERE rank = 1"

K_NEAREST_STATIONS_SQL = f"WITH {_ALL_PAIRS} SELECT capital_id, CAST(rank AS INTEGER), station, distance_m FROM ranked WHERE rank <= 3"

_DISTINCT_PLACES = "SELECT * FROM capital_seed WHERE (capital, id) IN (SELECT (capital, min(id)) FROM capital_seed GROUP BY capital)"

DISTINCT_PLACES_SQL = _DISTINCT_PLACES

PLAN_CHUNKS_SQL = f"""WITH p AS ({_DISTINCT_PLACES})
SELECT id AS capital_id, replace(capital, ' ', '_') AS slug, CAST(y0 AS INTEGER) AS y0, CAST(least(y0 + 9, 2025) AS INTEGER) AS y1,
       make_date(y0, 1, 1) AS start_date, make_date(least(y0 + 9, 2025), 12, 31) AS end_date,
       'weather_result/' || replace(capital, ' ', '_') || '/output-' || replace(capital, ' ', '_') || '-' || y0 || '-' || least(y0 + 9, 2025) || '.csv' AS path
FROM p, range(1970, 2021, 10) r(y0)"""

STATION_LIST_SQL = f"""WITH {_ALL_PAIRS}
SELECT c.id, c.name, c.country, c.region, c.latitude, c.longitude, c.elevation, c.timezone,
       round(r.distance_m, 1) AS distance, r.capital_id
FROM ranked r JOIN station_catalog c ON c.id = r.station
WHERE r.rank = 1 AND r.capital_id IN (SELECT id FROM ({_DISTINCT_PLACES}))"""

CHUNK_COVERAGE_SQL = f"""WITH {_ALL_PAIRS}, chunks AS ({PLAN_CHUNKS_SQL}),
st AS (SELECT capital_id, station FROM ranked WHERE rank = 1)
SELECT k.capital_id, k.y0, k.y1, st.station,
       (SELECT count(*) FROM provider_daily d WHERE d.station = st.station AND d.time BETWEEN k.start_date AND k.end_date) AS row_count,
       (SELECT count(*) FROM provider_daily d WHERE d.station = st.station AND d.time BETWEEN k.start_date AND k.end_date) > 0 AS has_data
FROM chunks k LEFT JOIN st ON st.capital_id = k.capital_id"""

LINK_DISTANCE_AUDIT_SQL = f"""WITH {_ALL_PAIRS}, l AS (
  SELECT TRY_CAST(trim(capital_id) AS BIGINT) AS capital_id, id AS station, TRY_CAST(trim(distance) AS DOUBLE) AS reported_m
  FROM station_links)
SELECT l.capital_id, l.station, l.reported_m, {_HAV} AS computed_m, r.station AS nearest,
       coalesce(r.station = l.station, false) AS is_nearest
FROM l JOIN capital_seed s ON s.id = l.capital_id
LEFT JOIN station_catalog c ON c.id = l.station
LEFT JOIN (SELECT * FROM ranked WHERE rank = 1) r ON r.capital_id = l.capital_id"""

SHARED_STATIONS_SQL = """WITH l AS (SELECT DISTINCT id AS station, TRY_CAST(trim(capital_id) AS BIGINT) AS capital_id FROM station_links)
SELECT station, count(l.capital_id) AS place_count, list(s.capital ORDER BY s.capital NULLS LAST) AS capitals
FROM l LEFT JOIN capital_seed s ON s.id = l.capital_id GROUP BY station HAVING count(l.capital_id) >= 2"""

UNLINKED_PLACES_SQL = f"""WITH {_BASE}
SELECT id AS capital_id, capital,
       CASE WHEN id NOT IN (SELECT capital_id FROM links WHERE capital_id IS NOT NULL) THEN 'no_link' ELSE 'no_observations' END AS reason
FROM capital_seed s
WHERE NOT EXISTS (SELECT 1 FROM links l JOIN curated c ON c.station = l.station WHERE l.capital_id = s.id AND c.time IS NOT NULL)"""

LONGEST_STREAK_PER_PLACE_SQL = f"""WITH {_BASE}, a AS ({ALL_CONDITION_STREAKS_SQL.replace(f"WITH {_BASE} ", "")})
SELECT capital, condition, start_date, end_date, duration_days FROM (
  SELECT *, row_number() OVER (PARTITION BY capital, condition ORDER BY duration_days DESC, start_date) AS rn FROM a)
WHERE rn = 1"""

DRY_SPELLS_PER_YEAR_SQL = f"""WITH {_BASE}, q AS (SELECT * FROM cd WHERE {_COND["dry"]}),
r AS ({_runs("q", "capital", "weather_date")})
SELECT capital, year, start_date, end_date, duration_days FROM (
  SELECT *, CAST(year(start_date) AS INTEGER) AS year,
         row_number() OVER (PARTITION BY capital, year(start_date) ORDER BY duration_days DESC, start_date) AS rn FROM r)
WHERE rn = 1"""

_BAD = [
    (n, f"{n} IS NOT NULL AND NOT regexp_full_match({n}, '\\s*') AND "
        + (f"({_day(n)}) IS NULL" if n == "time" else f"({_measure(n).rsplit(' AS ', 1)[0]}) IS NULL"))
    for n in ["time", *_MEASURES]
]

QUARANTINE_BAD_ROWS_SQL = f"""SELECT * FROM (
  SELECT src_file, line_no, landed_at, station,
         list_filter([{", ".join(f"CASE WHEN {cond} THEN '{n}' END" for n, cond in _BAD)}], lambda x: x IS NOT NULL) AS bad_columns
  FROM landed_obs) WHERE len(bad_columns) > 0"""

ACQUIRE_OBSERVATIONS_SQL = f"""WITH {_ALL_PAIRS}, p AS ({_DISTINCT_PLACES}),
st AS (SELECT r.capital_id, replace(p.capital, ' ', '_') AS slug, r.station FROM ranked r JOIN p ON p.id = r.capital_id WHERE r.rank = 1)
SELECT st.capital_id, st.slug, CAST(1970 + (year(d.time) - 1970) // 10 * 10 AS INTEGER) AS y0,
       CAST(least(1970 + (year(d.time) - 1970) // 10 * 10 + 9, 2025) AS INTEGER) AS y1,
       d.station, d.time, {", ".join("d." + m for m in _MEASURES)}
FROM provider_daily d JOIN st ON st.station = d.station
WHERE year(d.time) BETWEEN 1970 AND 2025"""

_PAIRS_50KM = """station_pairs AS (
  SELECT a.id AS station, b.id AS donor,
         2 * 6371000.0 * asin(least(1, sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS distance_m
  FROM station_catalog a, station_catalog b
  WHERE a.id <> b.id AND a.latitude IS NOT NULL AND a.longitude IS NOT NULL
    AND b.latitude IS NOT NULL AND b.longitude IS NOT NULL)"""

IMPUTE_FROM_NEIGHBORS_SQL = f"""WITH {_BASE}, {_PAIRS_50KM},
cand AS (
  SELECT m.station, m.time, p.donor, p.distance_m, d.tmax
  FROM upserted m JOIN station_pairs p ON p.station = m.station AND p.distance_m <= 50000
  JOIN upserted d ON d.station = p.donor AND d.time = m.time AND d.tmax IS NOT NULL
  WHERE m.tmax IS NULL)
SELECT station, time, donor, distance_m AS donor_distance_m, tmax FROM (
  SELECT *, row_number() OVER (PARTITION BY station, time ORDER BY distance_m, donor) AS rn FROM cand) WHERE rn = 1"""

LOAD_DIMENSIONS_SQL = """SELECT id, name, country, region,
       TRY_CAST(trim(latitude) AS DECIMAL(10,4)) AS latitude, TRY_CAST(trim(longitude) AS DECIMAL(10,4)) AS longitude,
       CASE WHEN regexp_full_match(trim(elevation), '[+-]?[0-9]+') THEN TRY_CAST(trim(elevation) AS INTEGER) END AS elevation,
       timezone, TRY_CAST(trim(distance) AS DECIMAL(10,1)) AS distance, TRY_CAST(trim(capital_id) AS BIGINT) AS capital_id
FROM station_links"""

PUBLISH_TABLES_SQL = f"""WITH {_BASE}
SELECT 'weather_data' AS table_name, count(*) AS row_count FROM curated
UNION ALL SELECT 'capitals', count(*) FROM capital_seed
UNION ALL SELECT 'stations', count(*) FROM station_links"""

WINDIEST_DAYS_SQL = f"""WITH {_BASE}
SELECT weather_date, wpgt, capital FROM cd WHERE wpgt IS NOT NULL
ORDER BY wpgt DESC, capital, weather_date NULLS LAST LIMIT 10"""

COLD_WAVES_SQL = f"""WITH {_BASE}, cold AS (SELECT * FROM daily WHERE tmin <= -10),
r AS ({_runs("cold", "capital_id", "weather_date")})
SELECT r.capital_id, start_date, end_date, duration_days AS days,
       (SELECT min(tmin) FROM cold c WHERE c.capital_id = r.capital_id AND c.weather_date BETWEEN start_date AND end_date) AS lowest_tmin
FROM r WHERE duration_days >= 3"""

MONTHLY_ANOMALY_SERIES_SQL = f"""WITH {_BASE}, n AS ({_NORMALS}),
m AS (SELECT capital_id, CAST(year(weather_date) AS INTEGER) AS year, CAST(month(weather_date) AS INTEGER) AS month,
             avg(tmax::DOUBLE) AS tmax_mean, CAST(sum(prcp) AS DECIMAL(20,2)) AS prcp_total, count(prcp) AS prcp_days
      FROM daily GROUP BY ALL)
SELECT m.capital_id, m.year, m.month, m.tmax_mean, n.tmax_normal, m.tmax_mean - n.tmax_normal AS tmax_anomaly,
       m.prcp_total, n.prcp_per_day * m.prcp_days AS prcp_expected,
       m.prcp_total::DOUBLE - n.prcp_per_day * m.prcp_days AS prcp_anomaly
FROM m LEFT JOIN n ON n.capital_id = m.capital_id AND n.month = m.month"""

HEAVY_PRECIPITATION_DAYS_SQL = f"""WITH {_BASE}, r AS (SELECT * FROM daily WHERE prcp > 0),
t AS (SELECT capital_id, quantile_cont(prcp::DOUBLE, 0.95) AS threshold FROM r GROUP BY capital_id)
SELECT r.capital_id, CAST(year(r.weather_date) AS INTEGER) AS year, t.threshold, count(*) AS heavy_days, max(r.prcp) AS wettest
FROM r JOIN t ON t.capital_id = r.capital_id WHERE r.prcp::DOUBLE > t.threshold
GROUP BY r.capital_id, year(r.weather_date), t.threshold"""

WIND_CLIMATE_SQL = f"""WITH {_BASE}
SELECT capital_id, CAST(year(weather_date) AS INTEGER) AS year, CAST(month(weather_date) AS INTEGER) AS month,
       count(*) AS days, avg(wspd::DOUBLE) AS wspd_mean, max(wpgt) AS wpgt_max,
       count(*) FILTER (WHERE wpgt >= 75) AS gale_days
FROM daily GROUP BY ALL"""

STATION_DAY_HISTORY_SQL = f"""WITH {_BASE},
said AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY station, time, landed_at ORDER BY src_file DESC, line_no DESC) AS rn
  FROM typed_all WHERE time IS NOT NULL) WHERE rn = 1),
marked AS (SELECT *, lag(row({_M})) OVER w IS DISTINCT FROM row({_M}) OR lag(landed_at) OVER w IS NULL AS starts
           FROM said WINDOW w AS (PARTITION BY station, time ORDER BY landed_at))
SELECT station, time, {_M}, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY station, time ORDER BY landed_at) AS valid_to
FROM marked WHERE starts"""


def _closest(m: str, what: str) -> str:
    return f"arg_min({what}, row(distance_m, station)) FILTER (WHERE {m} IS NOT NULL AND NOT isnan({m}))"


PLACE_DAILY_SERIES_SQL = f"""WITH {_ALL_PAIRS},
near AS (SELECT p.capital_id, p.distance_m, d.* FROM pairs p JOIN provider_daily d USING (station) WHERE p.distance_m <= 50000)
SELECT capital_id, time, {", ".join(f"{_closest(m, m)} AS {m}" for m in _MEASURES)},
       len(list_distinct([{", ".join(_closest(m, "station") for m in _MEASURES)}])) AS stations
FROM near GROUP BY capital_id, time"""

RECOVER_DAMAGED_LINES_SQL = f"""WITH {_BASE},
fixed AS (
  SELECT l.* REPLACE (
    CASE WHEN regexp_full_match(l.station, '[0-9]{{1,4}}') AND l.station NOT IN (SELECT id FROM station_catalog)
          AND lpad(l.station, 5, '0') IN (SELECT id FROM station_catalog) THEN lpad(l.station, 5, '0') ELSE l.station END AS station,
    CASE WHEN regexp_full_match(l.time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} 00:00:00') AND TRY_CAST(l.time[1:10] AS DATE) IS NOT NULL
         THEN l.time[1:10] ELSE l.time END AS time)
  FROM landed_obs l),
repaired AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY station, time ORDER BY landed_at DESC, src_file DESC, line_no DESC) AS rn
  FROM (SELECT src_file, line_no, landed_at, {_TYPED_SELECT} FROM fixed) WHERE time IS NOT NULL) WHERE rn = 1)
SELECT r.station, r.time, {", ".join("r." + m for m in _MEASURES)}, r.landed_at AS updated_at
FROM repaired r LEFT JOIN upserted u ON r.station = u.station AND r.time = u.time
WHERE u.station IS NULL OR r.landed_at <> u.updated_at OR {" OR ".join(f"r.{m} IS DISTINCT FROM u.{m}" for m in _MEASURES)}"""

_PERIODS = """log AS (
  SELECT *, lead(looked_up_at) OVER w AS next_at, lag(station) OVER w IS DISTINCT FROM station AS starts
  FROM (SELECT DISTINCT capital_id, looked_up_at, station FROM station_lookups)
  WINDOW w AS (PARTITION BY capital_id ORDER BY looked_up_at)),
periods AS (
  SELECT capital_id, any_value(station) AS station, min(looked_up_at) AS served_from, arg_max_null(next_at, looked_up_at) AS served_to, count(*) AS lookups
  FROM (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY capital_id ORDER BY looked_up_at) AS run FROM log)
  WHERE station IS NOT NULL GROUP BY capital_id, run)"""

STATION_SWITCHES_SQL = f"WITH {_PERIODS} SELECT * FROM periods"

STATION_SWITCH_BIAS_SQL = f"""WITH {_PERIODS},
switches AS (SELECT * FROM (
  SELECT capital_id, served_from AS switched_at, lag(station) OVER (PARTITION BY capital_id ORDER BY served_from) AS old_station, station AS new_station
  FROM periods) WHERE old_station <> new_station),
days AS (SELECT station, time, {", ".join(f"CAST(CASE WHEN NOT isnan({m}) THEN {m} END AS DECIMAL(20,2)) AS {m}" for m in ("tmax", "tmin", "prcp"))} FROM provider_daily)
SELECT s.capital_id, s.switched_at, s.old_station, s.new_station, count(n.time) AS shared_days,
       {", ".join(f"CAST(sum(n.{m} - o.{m}) AS DOUBLE) / nullif(count(n.{m} - o.{m}), 0) AS {m}_shift" for m in ("tmax", "tmin", "prcp"))}
FROM switches s LEFT JOIN (days o JOIN days n ON n.time = o.time) ON o.station = s.old_station AND n.station = s.new_station
GROUP BY ALL"""

REFRESH_STATION_LINKS_SQL = """WITH latest AS (
  SELECT capital_id, arg_max_null(station, looked_up_at) AS new_station FROM station_lookups GROUP BY capital_id),
listed AS (SELECT DISTINCT TRY_CAST(trim(capital_id) AS BIGINT) AS capital_id, id AS old_station FROM station_links)
SELECT capital_id, old_station, new_station,
       CASE WHEN old_station IS NULL THEN 'gained' WHEN new_station IS NULL THEN 'lost' ELSE 'switched' END AS change
FROM latest LEFT JOIN listed USING (capital_id) WHERE old_station IS DISTINCT FROM new_station"""

WARMING_TRENDS_SQL = f"""WITH {_BASE},
departures AS (
  SELECT capital_id, weather_date AS d, tmax::DOUBLE - avg(tmax::DOUBLE) OVER (PARTITION BY capital_id, month(weather_date)) AS departure
  FROM daily WHERE tmax IS NOT NULL),
trends AS (
  SELECT capital_id, count(*) AS days, min(d) AS first_day, max(d) AS last_day, regr_slope(departure, d - DATE '2000-01-01') * 3652.5 AS trend
  FROM departures GROUP BY capital_id)
SELECT capital_id, days, first_day, last_day, CASE WHEN days > 1 THEN CASE WHEN abs(trend) < 1e-9 THEN 0 ELSE trend END END AS trend FROM trends"""

ACQUISITION_TOTALS_SQL = f"SELECT count(*) FILTER (WHERE has_data) AS processed_chunks, count(*) AS total_chunks FROM ({CHUNK_COVERAGE_SQL})"

RETRACT_LANDINGS_SQL = f"""WITH {_BASE},
good AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY station, time ORDER BY landed_at DESC, src_file DESC, line_no DESC) AS rn
  FROM typed_all WHERE time IS NOT NULL AND NOT (landed_at >= '2026-06-01 00:00:00+00' AND landed_at < '2026-07-01 00:00:00+00')) WHERE rn = 1)
SELECT u.station, u.time, CASE WHEN g.station IS NULL THEN 'removed' ELSE 'restored' END AS change,
       {", ".join("g." + m for m in _MEASURES)}, g.landed_at AS updated_at
FROM upserted u LEFT JOIN good g ON u.station = g.station AND u.time = g.time
WHERE u.updated_at >= '2026-06-01 00:00:00+00' AND u.updated_at < '2026-07-01 00:00:00+00'"""

TYPICAL_YEAR_SQL = f"""WITH {_BASE},
d AS (SELECT *, month(weather_date) AS month, day(weather_date) AS day, year(weather_date) AS year
      FROM daily WHERE temp IS NOT NULL AND NOT (month(weather_date) = 2 AND day(weather_date) = 29)),
shares AS (SELECT capital_id, month, year, cume_dist() OVER (PARTITION BY capital_id, month ORDER BY temp) AS a,
                  cume_dist() OVER (PARTITION BY capital_id, month, year ORDER BY temp) AS b FROM d),
years AS (SELECT capital_id, month, year, avg(abs(a - b)) AS deviation FROM shares GROUP BY ALL HAVING count(*) >= 25),
best AS (SELECT * FROM years QUALIFY row_number() OVER (PARTITION BY capital_id, month ORDER BY round(deviation, 12), year) = 1)
SELECT capital_id, month, day, year, deviation, {_M} FROM d JOIN best USING (capital_id, month, year)"""

COVER_MISSING_PLACES_SQL = f"""WITH {_ALL_PAIRS},
missing AS ({UNLINKED_PLACES_SQL}),
kept AS (SELECT station, count(*) AS days, min(time) AS first_day, max(time) AS last_day
         FROM provider_daily WHERE year(time) BETWEEN 1970 AND 2025 GROUP BY station),
best AS (SELECT * FROM pairs JOIN kept USING (station)
         QUALIFY row_number() OVER (PARTITION BY capital_id ORDER BY distance_m, station) = 1),
listed AS (SELECT DISTINCT TRY_CAST(trim(capital_id) AS BIGINT) AS capital_id, id AS old_station FROM station_links)
SELECT capital_id, old_station, station AS new_station, distance_m, coalesce(days, 0) AS days, first_day, last_day
FROM missing LEFT JOIN listed USING (capital_id) LEFT JOIN best USING (capital_id)"""
