"""Reference SQL (DuckDB dialect) stating what the traffic reports return.

Each constant is an independent statement over views named after the tables
(page_traffic, report_views, ...).  The test suite runs it in DuckDB and
compares the rows with the Spark job of the same name.  The prelude defines
the parsed day and the cleaned device exactly as the library does.
"""

# Unicode white space as Python's str.strip() sees it, and a plain decimal number.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

TRAFFIC_PRELUDE = rf"""
WITH src_ AS (
  SELECT *,
         regexp_replace(traffic_date, '{_EDGE_WS}', '', 'g') AS td_,
         lower(regexp_replace(device_category, '{_EDGE_WS}', '', 'g')) AS device_
  FROM page_traffic
), num_ AS (
  SELECT *, CASE WHEN regexp_full_match(td_, '{_NUMBER}') THEN TRY_CAST(td_ AS DOUBLE) END AS n_
  FROM src_
), traffic AS (
  SELECT * EXCLUDE (td_, n_),
         CASE WHEN n_ = floor(n_) AND n_ BETWEEN 10000000 AND 99999999
              THEN CAST(try_strptime(CAST(CAST(n_ AS BIGINT) AS VARCHAR), '%Y%m%d') AS DATE)
         END AS day
  FROM num_
), kept AS (
  SELECT * FROM traffic
  WHERE day IS NOT NULL AND device_ IN ('desktop', 'mobile', 'tablet', 'smart tv')
)
"""

# Page_traffic columns in order, with the cleaned device in place.
_COLS_DEVICE = """source_file, source_sheet, exported_at, traffic_date, page_title, page_path,
  device_ AS device_category, country, channel, active_users, sessions, event_count,
  views_per_session, average_session_duration, bounce_rate, exits, returning_users"""


def _sum(c: str) -> str:
    return f"CAST(COALESCE(SUM({c}), 0) AS BIGINT)"


TRAFFIC_KPIS_SQL = TRAFFIC_PRELUDE + f"""
SELECT {_sum('active_users')} AS total_users, {_sum('sessions')} AS total_sessions,
       {_sum('event_count')} AS total_events, COUNT(DISTINCT page_title) AS distinct_titles
FROM kept
"""

COHORT_SHARE_SQL = TRAFFIC_PRELUDE + f"""
SELECT cohort_users, total_users,
       CASE WHEN total_users > 0 THEN 100 * CAST(cohort_users AS DOUBLE) / total_users END AS cohort_share
FROM (SELECT {_sum("CASE WHEN contains(lower(page_title), 'rural development') THEN active_users END")} AS cohort_users,
             {_sum('active_users')} AS total_users FROM kept)
"""

COHORT_SUMMARY_SQL = TRAFFIC_PRELUDE + f"""
SELECT COUNT(*) AS rows, {_sum('active_users')} AS users, {_sum('sessions')} AS sessions,
       COUNT(DISTINCT page_title) AS pages
FROM kept WHERE contains(lower(page_title), 'rural development')
HAVING COUNT(*) > 0
"""

TRAFFIC_TREND_SQL = TRAFFIC_PRELUDE + f"""
SELECT day, {_sum('active_users')} AS users FROM kept GROUP BY day ORDER BY day
"""

DEVICE_MIX_SQL = TRAFFIC_PRELUDE + f"""
, g AS (SELECT device_ AS device, {_sum('active_users')} AS users FROM kept GROUP BY device_)
SELECT device, users,
       CASE WHEN (SELECT SUM(users) FROM g) > 0
            THEN 100 * CAST(users AS DOUBLE) / (SELECT SUM(users) FROM g) END AS share_pct
FROM g ORDER BY users DESC, device
"""

CHANNEL_MIX_SQL = TRAFFIC_PRELUDE + f"""
, g AS (SELECT channel, {_sum('active_users')} AS users FROM kept GROUP BY channel)
SELECT channel, users,
       CASE WHEN (SELECT SUM(users) FROM g) > 0
            THEN 100 * CAST(users AS DOUBLE) / (SELECT SUM(users) FROM g) END AS share_pct
FROM g ORDER BY users DESC, channel NULLS LAST
"""

TOP_PAGES_SQL = TRAFFIC_PRELUDE + f"""
SELECT CAST(rank AS INTEGER) AS rank, page_title, users FROM (
  SELECT page_title, users,
         row_number() OVER (ORDER BY users DESC, page_title ASC NULLS LAST) AS rank
  FROM (SELECT page_title, {_sum('active_users')} AS users FROM kept GROUP BY page_title))
WHERE rank <= 15 ORDER BY rank
"""

PAGE_MOVERS_SQL = TRAFFIC_PRELUDE + f"""
, pages AS (
  SELECT page_title,
         {_sum("CASE WHEN day BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' THEN active_users END")} AS first_users,
         {_sum("CASE WHEN day BETWEEN DATE '2025-04-01' AND DATE '2025-06-30' THEN active_users END")} AS second_users
  FROM kept GROUP BY page_title
)
SELECT direction, CAST(position AS INTEGER) AS position, page_title, first_users, second_users, change FROM (
  SELECT *, row_number() OVER (PARTITION BY direction ORDER BY abs(change) DESC, page_title ASC NULLS LAST) AS position
  FROM (SELECT *, second_users - first_users AS change,
               CASE WHEN second_users > first_users THEN 'up' ELSE 'down' END AS direction
        FROM pages WHERE second_users <> first_users))
WHERE position <= 15
"""

DASHBOARD_CUBE_SQL = TRAFFIC_PRELUDE + f"""
SELECT month, device, country, channel, GROUPING(country) = 1 AS all_countries, GROUPING(channel) = 1 AS all_channels,
       COUNT(*) AS rows, {_sum('active_users')} AS users, {_sum('sessions')} AS sessions,
       {_sum('event_count')} AS events, COUNT(DISTINCT page_title) AS titles
FROM (SELECT CAST(date_trunc('month', day) AS DATE) AS month, device_ AS device, country, channel, active_users,
             sessions, event_count, page_title FROM kept)
GROUP BY CUBE (month, device, country, channel)
"""

TOP_COUNTRIES_SQL = TRAFFIC_PRELUDE + f"""
SELECT CAST(rank AS INTEGER) AS rank, country, users FROM (
  SELECT country, users,
         row_number() OVER (ORDER BY users DESC, country ASC NULLS LAST) AS rank
  FROM (SELECT country, {_sum('active_users')} AS users FROM kept
        WHERE country IS NOT NULL GROUP BY country))
WHERE rank <= 15 ORDER BY rank
"""

LEADING_PAGE_SQL = TRAFFIC_PRELUDE + f"""
, g AS (SELECT page_title, {_sum('active_users')} AS users FROM kept GROUP BY page_title)
SELECT page_title, users, 100 * CAST(users AS DOUBLE) / (SELECT SUM(users) FROM g) AS share_pct
FROM g WHERE (SELECT SUM(users) FROM g) > 0
ORDER BY users DESC, page_title ASC NULLS LAST LIMIT 1
"""

DAILY_TREND_BY_DEVICE_SQL = TRAFFIC_PRELUDE + f"""
SELECT day, device_ AS device, {_sum('active_users')} AS users, {_sum('sessions')} AS sessions
FROM kept GROUP BY day, device_ ORDER BY day, device
"""

COHORT_DAILY_TREND_SQL = TRAFFIC_PRELUDE + f"""
SELECT day, cohort_users, users,
       CASE WHEN users > 0 THEN 100 * CAST(cohort_users AS DOUBLE) / users END AS cohort_share
FROM (SELECT day,
             {_sum("CASE WHEN contains(lower(page_title), 'rural development') THEN active_users END")} AS cohort_users,
             {_sum('active_users')} AS users
      FROM kept GROUP BY day)
ORDER BY day
"""

WEEKLY_USERS_SQL = TRAFFIC_PRELUDE + f"""
SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, {_sum('active_users')} AS users,
       {_sum('sessions')} AS sessions, COUNT(DISTINCT page_title) AS titles
FROM kept GROUP BY 1 ORDER BY 1
"""

PAGE_DAILY_USERS_SQL = TRAFFIC_PRELUDE + f"""
SELECT page_title, day, {_sum('active_users')} AS users, {_sum('sessions')} AS sessions,
       COUNT(*) AS rows
FROM kept GROUP BY page_title, day
"""

TOP_PAGES_BY_COUNTRY_SQL = TRAFFIC_PRELUDE + f"""
SELECT country, CAST(rank AS INTEGER) AS rank, page_title, users FROM (
  SELECT country, page_title, users,
         row_number() OVER (PARTITION BY country ORDER BY users DESC, page_title ASC NULLS LAST) AS rank
  FROM (SELECT country, page_title, {_sum('active_users')} AS users FROM kept
        WHERE country IS NOT NULL GROUP BY country, page_title))
WHERE rank <= 5
"""

DATE_BOUNDS_SQL = TRAFFIC_PRELUDE + """
SELECT MIN(day) AS first_day, MAX(day) AS last_day FROM traffic
"""

FILE_TOTALS_SQL = TRAFFIC_PRELUDE + f"""
SELECT source_file, source_sheet, COUNT(*) AS rows, {_sum('active_users')} AS users,
       MIN(day) AS first_day, MAX(day) AS last_day,
       COUNT(*) FILTER (WHERE day IS NULL) AS undated_rows
FROM traffic GROUP BY source_file, source_sheet
"""

PREVIEW_ROWS_SQL = TRAFFIC_PRELUDE + f"""
SELECT CAST(row_number() OVER (ORDER BY day, page_title, device_category, country, channel,
          source_file, source_sheet, exported_at, traffic_date, page_path, active_users, sessions,
          event_count, views_per_session, average_session_duration, bounce_rate, exits,
          returning_users) AS INTEGER) AS row_no, *
FROM (SELECT {_COLS_DEVICE}, day FROM kept)
ORDER BY row_no LIMIT 500
"""

FACET_VALUES_SQL = TRAFFIC_PRELUDE + """
, base AS (SELECT * FROM kept)
SELECT DISTINCT 'device' AS facet, device_ AS value FROM base
UNION
SELECT DISTINCT 'country', country FROM base
  WHERE country IS NOT NULL AND device_ IN ('mobile')
UNION
SELECT DISTINCT 'channel', channel FROM base
  WHERE channel IS NOT NULL AND device_ IN ('mobile') AND country IN ('Canada', 'Mexico')
ORDER BY 1, 2
"""

FILTER_DATES_SQL = TRAFFIC_PRELUDE + """
SELECT * EXCLUDE (device_) FROM traffic
WHERE day BETWEEN DATE '2025-02-01' AND DATE '2025-03-31'
"""

FILTER_KNOWN_DEVICES_SQL = TRAFFIC_PRELUDE + f"""
SELECT {_COLS_DEVICE} FROM traffic
WHERE device_ IN ('desktop', 'mobile', 'tablet', 'smart tv')
"""

FILTER_VALUES_SQL = """
SELECT * FROM page_traffic
WHERE country IN ('United States', 'Canada') AND channel IN ('Organic Search', 'Referral')
"""

SEARCH_PAGES_SQL = """
SELECT * FROM page_traffic WHERE regexp_matches(page_title, 'loan|grant', 'i')
"""

FILTER_COHORT_SQL = """
SELECT * FROM page_traffic WHERE contains(lower(page_title), 'rural development')
"""

APPLY_FILTERS_SQL = TRAFFIC_PRELUDE + f"""
SELECT {_COLS_DEVICE}, day FROM kept
WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  AND device_ IN ('desktop', 'mobile')
  AND country IN ('United States', 'Canada', 'Mexico')
  AND channel IN ('Organic Search', 'Direct')
  AND regexp_matches(page_title, 'loan', 'i')
"""

PARSE_NUMERIC_DATES_SQL = TRAFFIC_PRELUDE + """
SELECT DISTINCT traffic_date, day FROM traffic
"""

_TEXT_TS = rf"""COALESCE(
    try_strptime(td_, '%Y-%m-%d %H:%M:%S'),
    try_strptime(td_, '%Y-%m-%d'),
    CASE WHEN regexp_full_match(td_, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
         THEN try_strptime(td_, '%m/%d/%Y') END,
    CASE WHEN regexp_full_match(td_, '[0-9]{{8}}') THEN try_strptime(td_, '%Y%m%d') END)"""

PARSE_TEXT_DATES_SQL = rf"""
WITH v AS (SELECT DISTINCT traffic_date FROM page_traffic),
t AS (SELECT traffic_date, regexp_replace(traffic_date, '{_EDGE_WS}', '', 'g') AS td_ FROM v)
SELECT traffic_date, CAST({_TEXT_TS} AS TIMESTAMP) AS parsed FROM t
"""

PARSE_COMPACT_DATES_SQL = rf"""
WITH t AS (SELECT traffic_date, regexp_replace(traffic_date, '{_EDGE_WS}', '', 'g') AS td_
           FROM page_traffic),
decision AS (
  SELECT COALESCE(AVG(CASE WHEN regexp_full_match(td_, '[0-9]{{8}}') THEN 1.0 ELSE 0.0 END) > 0.5,
                  false) AS compact FROM t),
v AS (SELECT DISTINCT traffic_date, td_ FROM t)
SELECT traffic_date,
       CAST(CASE WHEN compact
                 THEN CASE WHEN regexp_full_match(td_, '[0-9]{{8}}') THEN try_strptime(td_, '%Y%m%d') END
                 ELSE {_TEXT_TS} END AS TIMESTAMP) AS parsed,
       compact
FROM v, decision
"""

NORMALIZE_DEVICE_SQL = rf"""
WITH v AS (SELECT DISTINCT device_category FROM page_traffic)
SELECT device_category, lower(regexp_replace(device_category, '{_EDGE_WS}', '', 'g')) AS device,
       COALESCE(lower(regexp_replace(device_category, '{_EDGE_WS}', '', 'g'))
                IN ('desktop', 'mobile', 'tablet', 'smart tv'), false) AS allowed
FROM v
"""

# ---------------------------------------------------------------- cohort features

_COHORT_ROWS = """
, cohort AS (SELECT * FROM kept WHERE contains(lower(page_title), 'rural development'))
"""

_DSUM = "COALESCE(SUM(CASE WHEN NOT isnan({c}) THEN {c} END), 0.0)"

PAGE_ROLLUP_SQL = TRAFFIC_PRELUDE + _COHORT_ROWS + f"""
SELECT page_title, {_sum('active_users')} AS active_users, {_sum('sessions')} AS sessions,
       {_sum('event_count')} AS event_count,
       {_DSUM.format(c='views_per_session')} AS views_per_session,
       {_DSUM.format(c='average_session_duration')} AS average_session_duration,
       {_DSUM.format(c='bounce_rate')} AS bounce_rate
FROM cohort GROUP BY page_title
"""

SESSIONS_PER_USER_SQL = TRAFFIC_PRELUDE + _COHORT_ROWS + f"""
SELECT page_title, users, sessions,
       CASE WHEN users = 0 THEN 0.0 ELSE CAST(sessions AS DOUBLE) / users END AS sessions_per_user
FROM (SELECT page_title, {_sum('active_users')} AS users, {_sum('sessions')} AS sessions
      FROM cohort GROUP BY page_title)
"""

PAGE_USER_SHARE_SQL = TRAFFIC_PRELUDE + _COHORT_ROWS + f"""
, p AS (SELECT page_title, {_sum('active_users')} AS users FROM cohort GROUP BY page_title)
SELECT page_title, users,
       CASE WHEN (SELECT SUM(users) FROM p) > 0
            THEN CAST(users AS DOUBLE) / (SELECT SUM(users) FROM p) ELSE 0.0 END
         AS share_of_cohort_users
FROM p
"""

_FEATURE_NAMES = ("active_users", "sessions", "event_count", "views_per_session",
                  "average_session_duration", "bounce_rate", "sessions_per_user",
                  "share_of_cohort_users")

_SANITIZED = TRAFFIC_PRELUDE + _COHORT_ROWS + f"""
, p AS (SELECT page_title, {_sum('active_users')} AS active_users, {_sum('sessions')} AS sessions,
               {_sum('event_count')} AS event_count,
               {_DSUM.format(c='views_per_session')} AS views_per_session,
               {_DSUM.format(c='average_session_duration')} AS average_session_duration,
               {_DSUM.format(c='bounce_rate')} AS bounce_rate
        FROM cohort GROUP BY page_title)
, f AS (SELECT page_title, CAST(active_users AS DOUBLE) AS active_users,
               CAST(sessions AS DOUBLE) AS sessions, CAST(event_count AS DOUBLE) AS event_count,
               views_per_session, average_session_duration, bounce_rate,
               CASE WHEN active_users = 0 THEN 0.0
                    ELSE CAST(sessions AS DOUBLE) / active_users END AS sessions_per_user,
               CASE WHEN (SELECT SUM(active_users) FROM p) > 0
                    THEN CAST(active_users AS DOUBLE) / (SELECT SUM(active_users) FROM p)
                    ELSE 0.0 END AS share_of_cohort_users
        FROM p)
"""

SANITIZE_FEATURES_SQL = _SANITIZED + "SELECT * FROM f\n"

_LOGGED = _SANITIZED + ", lg AS (SELECT page_title, " + ", ".join(
    f"CASE WHEN MIN({c}) OVER () >= 0 AND MAX({c}) OVER () > 10 THEN ln(1 + {c}) ELSE {c} END AS {c}"
    for c in _FEATURE_NAMES) + " FROM f)\n"

LOG_SCALE_FEATURES_SQL = _LOGGED + "SELECT * FROM lg\n"

STANDARDIZE_FEATURES_SQL = _LOGGED + "SELECT page_title, " + ", ".join(
    f"CASE WHEN MIN({c}) OVER () = MAX({c}) OVER () THEN 0.0 "
    f"ELSE ({c} - AVG({c}) OVER ()) / STDDEV_POP({c}) OVER () END AS {c}"
    for c in _FEATURE_NAMES) + " FROM lg\n"

USABLE_METRICS_SQL = TRAFFIC_PRELUDE + _COHORT_ROWS + """
, c AS (SELECT
    COUNT(active_users) AS active_users, COUNT(sessions) AS sessions,
    COUNT(event_count) AS event_count,
    COUNT(CASE WHEN NOT isnan(views_per_session) THEN 1 END) AS views_per_session,
    COUNT(CASE WHEN NOT isnan(average_session_duration) THEN 1 END) AS average_session_duration,
    COUNT(CASE WHEN NOT isnan(bounce_rate) THEN 1 END) AS bounce_rate,
    COUNT(exits) AS exits, COUNT(returning_users) AS returning_users FROM cohort)
, u AS (
  UNPIVOT c ON active_users, sessions, event_count, views_per_session, average_session_duration,
             bounce_rate, exits, returning_users INTO NAME metric VALUE non_null_values)
, m AS (SELECT metric, CAST(list_position(['active_users', 'sessions', 'event_count',
          'views_per_session', 'average_session_duration', 'bounce_rate', 'exits',
          'returning_users'], metric) AS INTEGER) AS position,
          CAST(non_null_values AS BIGINT) AS non_null_values, non_null_values > 0 AS usable FROM u)
SELECT metric, position, non_null_values, usable,
       usable AND SUM(CAST(usable AS INTEGER)) OVER (ORDER BY position) <= 6 AS selected
FROM m ORDER BY position
"""

# ---------------------------------------------------------------- data quality

# Profiled columns: name, whether NaN counts as missing, Spark type name.
_PROFILE_COLUMNS = (
    ("source_file", False, "string"), ("source_sheet", False, "string"),
    ("exported_at", False, "timestamp_ntz"), ("traffic_date", False, "string"),
    ("page_title", False, "string"), ("page_path", False, "string"),
    ("device_category", False, "string"), ("country", False, "string"),
    ("channel", False, "string"), ("active_users", False, "bigint"),
    ("sessions", False, "bigint"), ("event_count", False, "bigint"),
    ("views_per_session", True, "double"), ("average_session_duration", True, "double"),
    ("bounce_rate", True, "double"), ("exits", False, "bigint"),
    ("returning_users", False, "bigint"),
)


def _profile_sql(source: str, with_position: bool, date_column: str | None = None) -> str:
    parts = []
    for i, (c, is_float, dtype) in enumerate(_PROFILE_COLUMNS):
        dtype = "date" if c == date_column else dtype
        missing = f"({c} IS NULL OR isnan({c}))" if is_float else f"{c} IS NULL"
        present = f"CASE WHEN NOT isnan({c}) THEN {c} END" if is_float else c
        pos = f"CAST({i + 1} AS INTEGER) AS position, " if with_position else ""
        parts.append(
            f"SELECT '{c}' AS \"column\", {pos}'{dtype}' AS dtype, COUNT(*) FILTER (WHERE {missing}) AS missing_values, "
            f"CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE {missing}) / COUNT(*) END "
            f"AS missing_rate, COUNT(DISTINCT {present}) AS unique_values FROM {source}")
    return "\nUNION ALL\n".join(parts)


PROFILE_COLUMNS_SQL = "SELECT \"column\", position, dtype, missing_values, missing_rate, unique_values FROM (" \
    + _profile_sql("page_traffic", True) + ")"

DATA_QUALITY_REPORT_SQL = TRAFFIC_PRELUDE + f"""
, profiled AS (SELECT source_file, source_sheet, exported_at, day AS traffic_date, page_title,
    page_path, device_ AS device_category, country, channel, active_users, sessions, event_count,
    views_per_session, average_session_duration, bounce_rate, exits, returning_users FROM kept)
SELECT "column", dtype, missing_values, missing_rate, unique_values FROM (
""" + _profile_sql("profiled", False, "traffic_date") + ")"

_ALL_COLUMNS = ", ".join(c for c, _, _ in _PROFILE_COLUMNS)
_CONTENT_COLUMNS = ", ".join(c for c, _, _ in _PROFILE_COLUMNS[2:])

REPEATED_ROW_REPORT_SQL = f"""
SELECT source_file, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS distinct_rows,
       CAST(SUM(n) AS BIGINT) - COUNT(*) AS repeated_rows
FROM (SELECT {_ALL_COLUMNS}, COUNT(*) AS n FROM page_traffic GROUP BY ALL)
GROUP BY source_file
"""

DUPLICATE_EXPORTS_SQL = f"""
WITH d AS (SELECT DISTINCT source_file, {_CONTENT_COLUMNS} FROM page_traffic),
content AS (
  SELECT source_file,
         string_agg(CAST(to_json(struct_pack({_CONTENT_COLUMNS})) AS VARCHAR), chr(1)
                    ORDER BY CAST(to_json(struct_pack({_CONTENT_COLUMNS})) AS VARCHAR)) AS body,
         COUNT(*) AS n
  FROM d GROUP BY source_file),
counts AS (SELECT source_file, COUNT(*) AS rows FROM page_traffic GROUP BY source_file)
SELECT a.source_file AS file_a, b.source_file AS file_b, ca.rows AS rows_a, cb.rows AS rows_b
FROM content a JOIN content b ON a.body = b.body AND a.source_file < b.source_file
JOIN counts ca ON ca.source_file = a.source_file
JOIN counts cb ON cb.source_file = b.source_file
WHERE a.n > 0
"""

TITLE_VARIANTS_SQL = rf"""
WITH t AS (SELECT page_title, COUNT(*) AS n FROM page_traffic
           WHERE page_title IS NOT NULL GROUP BY page_title)
SELECT lower(regexp_replace(page_title, '{_EDGE_WS}', '', 'g')) AS normalized_title,
       COUNT(*) AS variants, CAST(SUM(n) AS BIGINT) AS rows,
       list_sort(list(page_title)) AS variant_list
FROM t GROUP BY 1 HAVING COUNT(*) >= 2
"""

KPI_CARDS_SQL = TRAFFIC_PRELUDE + f"""
, t AS (SELECT {_sum('active_users')} AS users, {_sum('sessions')} AS sessions,
               {_sum('event_count')} AS events, COUNT(DISTINCT page_title) AS titles,
               {_sum("CASE WHEN contains(lower(page_title), 'rural development') THEN active_users END")}
                 AS cohort_users FROM kept)
SELECT CAST(1 AS INTEGER) AS card_order, 'Total Users' AS label, format('{{:,d}}', users) AS value FROM t
UNION ALL SELECT 2, 'Total Sessions', format('{{:,d}}', sessions) FROM t
UNION ALL SELECT 3, 'Total Events', format('{{:,d}}', events) FROM t
UNION ALL SELECT 4, 'Unique Pages', format('{{:,d}}', titles) FROM t
UNION ALL SELECT 5, 'Rural Dev Share',
  CASE WHEN users > 0 THEN format('{{:.1f}}%', 100 * CAST(cohort_users AS DOUBLE) / users)
       ELSE 'N/A' END FROM t
"""

TRAFFIC_INSIGHTS_SQL = TRAFFIC_PRELUDE + f"""
, g AS (SELECT page_title, {_sum('active_users')} AS users FROM kept GROUP BY page_title)
, lead AS (SELECT page_title, users FROM g ORDER BY users DESC, page_title ASC NULLS LAST LIMIT 1)
, t AS (SELECT COUNT(*) AS rows, {_sum('sessions')} AS sessions,
               COUNT(DISTINCT page_title) AS titles, (SELECT SUM(users) FROM g) AS total FROM kept)
, s AS (
  SELECT 'leading_page' AS kind, 1 AS k,
         COALESCE((SELECT page_title FROM lead), '(no title)')
           || ' leads all pages with '
           || format('{{:.1f}}', 100 * CAST((SELECT users FROM lead) AS DOUBLE) / total)
           || '% of the selected users.' AS sentence
  FROM t WHERE rows > 0 AND total > 0
  UNION ALL SELECT 'sessions', 2, 'Visitors started ' || format('{{:,d}}', sessions)
           || ' sessions in this selection.' FROM t WHERE rows > 0
  UNION ALL SELECT 'titles', 3, 'They saw pages under ' || format('{{:,d}}', titles)
           || ' different titles.' FROM t WHERE rows > 0
  UNION ALL SELECT 'empty', 0, 'The chosen filters leave no traffic.' FROM t WHERE rows = 0)
SELECT kind, CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS position, sentence FROM s
"""

EXPORT_FILTERED_ROWS_SQL = TRAFFIC_PRELUDE + """
SELECT source_file, source_sheet, exported_at, day AS traffic_date, page_title, page_path,
       device_ AS device_category, country, channel, active_users, sessions, event_count,
       views_per_session, average_session_duration, bounce_rate, exits, returning_users
FROM kept
"""

# ---------------------------------------------------------------- saved views
# Templates: __VIEW_IDS__ stands for the views whose search pattern compiles
# (pattern validity is decided by the regex engine, not expressible in SQL).

_VIEW_ROWS = TRAFFIC_PRELUDE + """
, v AS (SELECT * FROM report_views WHERE view_id IN (__VIEW_IDS__))
, j AS (
  SELECT v.view_id, v.cohort_phrase, v.top_n, t.*
  FROM v JOIN traffic t ON
    (CASE WHEN (v.start_date IS NULL) <> (v.end_date IS NULL) THEN true
          WHEN v.start_date IS NULL THEN t.day IS NOT NULL
          ELSE t.day BETWEEN v.start_date AND v.end_date END)
    AND t.device_ IN ('desktop', 'mobile', 'tablet', 'smart tv')
    AND (v.devices IS NULL OR len(v.devices) = 0 OR COALESCE(list_contains(v.devices, t.device_), false))
    AND (v.countries IS NULL OR len(v.countries) = 0 OR COALESCE(list_contains(v.countries, t.country), false))
    AND (v.channels IS NULL OR len(v.channels) = 0 OR COALESCE(list_contains(v.channels, t.channel), false))
    AND (v.search IS NULL OR v.search = '' OR COALESCE(regexp_matches(t.page_title, v.search, 'i'), false)))
"""

SAVED_VIEW_OVERVIEW_SQL_TEMPLATE = _VIEW_ROWS + f"""
, a AS (SELECT view_id, COUNT(*) AS kept_rows, {_sum('active_users')} AS users,
               {_sum('sessions')} AS sessions, {_sum('event_count')} AS events,
               COUNT(DISTINCT page_title) AS titles,
               {_sum("CASE WHEN contains(lower(page_title), lower(cohort_phrase)) THEN active_users END")}
                 AS cohort_users
        FROM j GROUP BY view_id)
SELECT v.view_id, COALESCE(kept_rows, 0) AS kept_rows, COALESCE(users, 0) AS users,
       COALESCE(sessions, 0) AS sessions, COALESCE(events, 0) AS events,
       COALESCE(titles, 0) AS titles,
       CASE WHEN users > 0 THEN 100 * CAST(cohort_users AS DOUBLE) / users END AS cohort_share
FROM v LEFT JOIN a USING (view_id)
"""

SAVED_VIEW_TOP_PAGES_SQL_TEMPLATE = _VIEW_ROWS + f"""
SELECT view_id, CAST(rank AS INTEGER) AS rank, page_title, users FROM (
  SELECT view_id, top_n, page_title, users,
         row_number() OVER (PARTITION BY view_id ORDER BY users DESC, page_title ASC NULLS LAST) AS rank
  FROM (SELECT view_id, top_n, page_title, {_sum('active_users')} AS users FROM j
        GROUP BY view_id, top_n, page_title))
WHERE rank <= top_n
"""


def for_views(template: str, view_ids) -> str:
    """Fill a saved-view template with the usable view ids."""
    return template.replace("__VIEW_IDS__", ", ".join(str(int(v)) for v in view_ids) or "NULL")

BOUNCE_RATE_SCALE_SQL = """
WITH s AS (
  SELECT source_file, COUNT(*) AS rows,
         COUNT(CASE WHEN NOT isnan(bounce_rate) THEN bounce_rate END) AS rated_rows,
         MAX(CASE WHEN NOT isnan(bounce_rate) THEN bounce_rate END) AS max_rate,
         COUNT(*) FILTER (WHERE NOT isnan(bounce_rate) AND (bounce_rate < 0 OR bounce_rate > 100))
           AS out_of_range
  FROM page_traffic GROUP BY source_file)
SELECT source_file, rows, rated_rows, max_rate, out_of_range,
       CASE WHEN rated_rows = 0 THEN 'unknown' WHEN max_rate > 1 THEN 'percent'
            ELSE 'fraction' END AS scale
FROM s
"""

EXPORT_LAG_REPORT_SQL = TRAFFIC_PRELUDE + """
, l AS (SELECT source_file, exported_at, day,
               datediff('day', day, CAST(exported_at AS DATE)) AS lag FROM traffic)
SELECT source_file, MAX(exported_at) AS exported_at, COUNT(day) AS dated_rows,
       MIN(lag) AS min_lag_days, MAX(lag) AS max_lag_days,
       COUNT(*) FILTER (WHERE lag > 14) AS late_rows,
       CASE WHEN COUNT(day) > 0 THEN (COUNT(*) FILTER (WHERE lag > 14)) / COUNT(day) END AS late_share
FROM l GROUP BY source_file
"""

TREND_REVISIONS_SQL = TRAFFIC_PRELUDE + f"""
, brought AS (
  SELECT day, CAST(exported_at AS DATE) AS export_day, COUNT(*) AS rows, {_sum('active_users')} AS users
  FROM kept GROUP BY ALL
), running AS (
  SELECT *, CAST(SUM(users) OVER (PARTITION BY day ORDER BY export_day) AS BIGINT) AS users_so_far,
         CAST(SUM(users) OVER (PARTITION BY day) AS BIGINT) AS final_users
  FROM brought
)
SELECT *, CASE WHEN final_users > 0 THEN 100.0 * users_so_far / final_users END AS known_share FROM running
"""

MISSED_COHORT_PAGES_SQL = TRAFFIC_PRELUDE + f"""
, pages AS (SELECT page_title, COUNT(*) AS rows, {_sum('active_users')} AS users FROM kept GROUP BY page_title)
SELECT *, 100.0 * users / NULLIF((SELECT {_sum('active_users')} FROM kept), 0) AS missed_share
FROM pages
WHERE NOT contains(lower(page_title), 'rural development')
  AND contains(regexp_replace(lower(page_title), '[^\\p{{L}}\\p{{Nd}}]', '', 'g'), 'ruraldevelopment')
"""

DAILY_REPORT_STORE_SQL = TRAFFIC_PRELUDE + """
, sets AS (
  SELECT day, active_users, COUNT(*) - 1 AS more
  FROM kept
  GROUP BY day, exported_at, traffic_date, page_title, page_path, device_category, country, channel, active_users,
    sessions, event_count, views_per_session, average_session_duration, bounce_rate, exits, returning_users
)
SELECT day, COUNT(*) AS rows, CAST(SUM(more) AS BIGINT) AS copies_removed,
       CAST(COALESCE(SUM(active_users), 0) AS BIGINT) AS users,
       CAST(COALESCE(SUM(active_users * more), 0) AS BIGINT) AS users_removed
FROM sets GROUP BY day
"""

# Reads every range's rows, so only for small tables.
DATE_RANGE_HEADLINES_SQL = TRAFFIC_PRELUDE + f"""
, pages AS (
  SELECT day, page_title, {_sum('active_users')} AS active_users, {_sum('sessions')} AS sessions,
         {_sum('event_count')} AS event_count
  FROM kept GROUP BY day, page_title
), days AS (SELECT DISTINCT day FROM kept), ranges AS (
  SELECT a.day AS start_day, b.day AS end_day FROM days a JOIN days b ON a.day <= b.day
), figures AS (
  SELECT start_day, end_day, {_sum('active_users')} AS users, {_sum('sessions')} AS sessions,
         {_sum('event_count')} AS events, COUNT(DISTINCT page_title) AS titles,
         {_sum("CASE WHEN contains(lower(page_title), 'rural development') THEN active_users END")} AS cohort_users,
         COUNT(DISTINCT CASE WHEN contains(lower(page_title), 'rural development') THEN page_title END) AS cohort_titles
  FROM ranges JOIN pages ON day BETWEEN start_day AND end_day GROUP BY ALL
)
SELECT *, CASE WHEN users > 0 THEN 100.0 * cohort_users / users END AS cohort_share FROM figures
"""
