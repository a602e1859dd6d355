"""DuckDB statements that state what the web-log jobs return, over views named
after the input tables. The tests run them beside the Spark jobs."""

_MAIN = (
    r'^(\S+) (\S+) (\S+) \[([^\]]*)\] {1,2}"([^ "]*) ([^ "]*) ([^ "]*)" ([0-9]{3}) ([0-9]+|-) '
    r'"([^"]*)" "([^"]*)" (\S+) "([^"]*)"$'
)
_COMMON = r'^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]*) ([^ "]*) ([^ "]*)" ([0-9]{3}) ([0-9]+|-)$'
_NAMES = "['ipaddress','clientidentd','userid','t','method','endpoint','protocol','rc','cs','referrer','agent','duration','ips']"
_NAMES9 = "['ipaddress','clientidentd','userid','t','method','endpoint','protocol','rc','cs']"

# Every input row with its layout match and parsed fields.
_LAYOUTS = f"""
layouts AS (
  SELECT log_file, line,
         CASE WHEN regexp_matches(line, '{_MAIN}') THEN regexp_extract(line, '{_MAIN}', {_NAMES}) END AS gm,
         CASE WHEN regexp_matches(line, '{_COMMON}') THEN regexp_extract(line, '{_COMMON}', {_NAMES9}) END AS gc
  FROM weblog_lines
),
fields AS (
  SELECT log_file, line, gm IS NOT NULL AS is_main,
         CASE WHEN gm IS NOT NULL THEN gm.ipaddress ELSE gc.ipaddress END AS ipaddress,
         CASE WHEN gm IS NOT NULL THEN gm.clientidentd ELSE gc.clientidentd END AS clientidentd,
         CASE WHEN gm IS NOT NULL THEN gm.userid ELSE gc.userid END AS userid,
         try_strptime(CASE WHEN gm IS NOT NULL THEN gm.t ELSE gc.t END, '%d/%b/%Y:%H:%M:%S %z') AS ts,
         CASE WHEN gm IS NOT NULL THEN gm.method ELSE gc.method END AS method,
         CASE WHEN gm IS NOT NULL THEN gm.endpoint ELSE gc.endpoint END AS endpoint,
         CASE WHEN gm IS NOT NULL THEN gm.protocol ELSE gc.protocol END AS protocol,
         CASE WHEN gm IS NOT NULL THEN gm.rc ELSE gc.rc END AS rc,
         CASE WHEN gm IS NOT NULL THEN gm.cs ELSE gc.cs END AS cs,
         gm.referrer AS referrer, gm.agent AS agent, gm.duration AS duration,
         string_split(gm.ips, ', ') AS ipl
  FROM layouts
  WHERE gm IS NOT NULL OR gc IS NOT NULL
)"""

# The parsed rows of the access log.
PARSED_LOG_CTE = _LAYOUTS + """,
parsed AS (
  SELECT log_file, ipaddress, clientidentd, userid,
         (ts AT TIME ZONE 'UTC') AS event_time,
         method, endpoint, protocol, CAST(rc AS INTEGER) AS response_code,
         CASE WHEN cs = '-' THEN NULL ELSE CAST(cs AS BIGINT) END AS content_size,
         referrer, agent, duration,
         ipl[1] AS ip1, ipl[2] AS ip2, ipl[3] AS ip3, ipl[4] AS ip4
  FROM fields WHERE ts IS NOT NULL
)"""

WEBLOG_PARSE_SQL = "WITH " + PARSED_LOG_CTE + "\nSELECT * FROM parsed"

WEBLOG_BAD_LINES_SQL = "WITH " + _LAYOUTS + """
SELECT w.log_file, w.line FROM weblog_lines w
WHERE NOT (
  (regexp_matches(w.line, '""" + _MAIN + """') OR regexp_matches(w.line, '""" + _COMMON + """'))
  AND try_strptime(COALESCE(regexp_extract(w.line, '\\[([^\\]]*)\\]', 1), ''), '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL
)"""

# Country per distinct client address.
GEO_CTE = PARSED_LOG_CTE + r""",
ips AS (
  SELECT ip, CASE WHEN regexp_matches(ip, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$')
                   AND TRY_CAST(split_part(ip, '.', 1) AS BIGINT) <= 255 AND TRY_CAST(split_part(ip, '.', 2) AS BIGINT) <= 255
                   AND TRY_CAST(split_part(ip, '.', 3) AS BIGINT) <= 255 AND TRY_CAST(split_part(ip, '.', 4) AS BIGINT) <= 255
              THEN TRY_CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
                 + TRY_CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(ip, '.', 4) AS BIGINT) END AS ip_num
  FROM (SELECT DISTINCT ip1 AS ip FROM parsed WHERE ip1 IS NOT NULL)
),
hits AS (
  SELECT i.ip, i.ip_num, upper(r.cca2) AS cca2,
         row_number() OVER (PARTITION BY i.ip ORDER BY r.ip_from DESC NULLS LAST) AS rn
  FROM ips i LEFT JOIN ip_ranges r ON i.ip_num BETWEEN r.ip_from AND r.ip_to
),
cc AS (
  SELECT cca2, cca3, country_name FROM (
    SELECT *, row_number() OVER (PARTITION BY cca2 ORDER BY country_name COLLATE "binary") AS rn FROM country_codes WHERE cca2 IS NOT NULL
  ) WHERE rn = 1
),
geo AS (
  SELECT h.ip, h.ip_num, h.cca2, cc.cca3, cc.country_name FROM hits h LEFT JOIN cc ON h.cca2 = cc.cca2 WHERE h.rn = 1
)"""

IP_GEOLOCATE_SQL = "WITH " + GEO_CTE + "\nSELECT * FROM geo"

_BROWSER_CASE = """CASE
  WHEN agent IS NULL THEN NULL
  WHEN contains(agent, 'bot') OR contains(agent, 'Crawler') OR contains(agent, 'spider') THEN 'Crawler'
  WHEN contains(agent, 'Edg/') THEN 'Edge'
  WHEN contains(agent, 'OPR/') THEN 'Opera'
  WHEN contains(agent, 'CriOS/') THEN 'Chrome Mobile'
  WHEN contains(agent, 'Chrome/') AND contains(agent, 'Mobile') THEN 'Chrome Mobile'
  WHEN contains(agent, 'Chrome/') THEN 'Chrome'
  WHEN contains(agent, 'Firefox/') THEN 'Firefox'
  WHEN contains(agent, 'Mobile/') AND contains(agent, 'Safari/') THEN 'Mobile Safari'
  WHEN contains(agent, 'Safari/') THEN 'Safari'
  WHEN contains(agent, 'curl/') THEN 'curl'
  ELSE 'Other' END"""
_OS_CASE = """CASE
  WHEN agent IS NULL THEN NULL
  WHEN contains(agent, 'Windows NT') THEN 'Windows'
  WHEN contains(agent, 'Android') THEN 'Android'
  WHEN contains(agent, 'iPhone') OR contains(agent, 'iPad') THEN 'iOS'
  WHEN contains(agent, 'Mac OS X') THEN 'Mac OS X'
  WHEN contains(agent, 'Linux') THEN 'Linux'
  ELSE 'Other' END"""

AGENT_FAMILIES_SQL = "WITH " + PARSED_LOG_CTE + f"""
SELECT agent, {_BROWSER_CASE} AS browser_family, {_OS_CASE} AS os_family
FROM (SELECT DISTINCT agent FROM parsed WHERE agent IS NOT NULL)"""

VISITS_CTE = GEO_CTE + f""",
visits AS (
  SELECT md5(CAST(length(p.ip1) AS VARCHAR) || ':' || p.ip1 || p.agent) AS visitor_id,
         g.cca3, p.event_time,
         {_BROWSER_CASE.replace('agent', 'p.agent')} AS browser_family,
         {_OS_CASE.replace('agent', 'p.agent')} AS os_family,
         p.endpoint, p.referrer, p.method, p.response_code, p.content_size
  FROM parsed p LEFT JOIN geo g ON p.ip1 = g.ip
  WHERE p.ip1 IS NOT NULL AND p.agent IS NOT NULL
)"""

WEBLOG_ENRICH_VISITS_SQL = "WITH " + VISITS_CTE + "\nSELECT * FROM visits"

USERS_BY_BROWSER_SQL = "WITH " + VISITS_CTE + """
SELECT browser_family, COUNT(DISTINCT visitor_id) AS users, COUNT(*) AS events
FROM visits GROUP BY browser_family
ORDER BY users DESC, browser_family COLLATE "binary" LIMIT 10"""

USERS_BY_OS_SQL = "WITH " + VISITS_CTE + """
SELECT os_family, COUNT(DISTINCT visitor_id) AS users
FROM visits GROUP BY os_family
ORDER BY users DESC, os_family COLLATE "binary" LIMIT 10"""

USERS_BY_COUNTRY_SQL = "WITH " + VISITS_CTE + """
SELECT cca3, COUNT(DISTINCT visitor_id) AS users FROM visits GROUP BY cca3"""

EVENTS_BY_HOUR_SQL = "WITH " + VISITS_CTE + """
SELECT CAST(hour(event_time) AS INTEGER) AS hour, COUNT(*) AS events FROM visits GROUP BY 1 ORDER BY 1"""

WEBLOG_SESSIONS_SQL = "WITH " + VISITS_CTE + """,
marked AS (
  SELECT visitor_id, event_time, endpoint,
         CASE WHEN lag(event_time) OVER w IS NULL
                OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS brk
  FROM visits WINDOW w AS (PARTITION BY visitor_id ORDER BY event_time)
),
numbered AS (
  SELECT *, SUM(brk) OVER (PARTITION BY visitor_id ORDER BY event_time, brk DESC ROWS UNBOUNDED PRECEDING) AS sid FROM marked
)
SELECT visitor_id, MIN(event_time) AS session_start, MAX(event_time) AS session_end,
       COUNT(*) AS events, COUNT(DISTINCT endpoint) AS pages
FROM numbered GROUP BY visitor_id, sid"""

WEBLOG_HOURLY_SQL = "WITH " + PARSED_LOG_CTE + """
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS events
FROM parsed GROUP BY 1, 2"""

TOP_ENDPOINTS_SQL = "WITH " + VISITS_CTE + """
SELECT endpoint, COUNT(*) AS visits, COUNT(DISTINCT visitor_id) AS users
FROM visits WHERE endpoint IS NOT NULL GROUP BY endpoint
ORDER BY visits DESC, endpoint COLLATE "binary" LIMIT 10"""

WEBLOG_VISITOR_RETENTION_SQL = "WITH " + VISITS_CTE + """,
days AS (SELECT DISTINCT visitor_id, CAST(event_time AS DATE) AS day FROM visits)
SELECT d.day, COUNT(DISTINCT d.visitor_id) AS visitors, COUNT(DISTINCT n.visitor_id) AS returned,
       COUNT(DISTINCT n.visitor_id) / COUNT(DISTINCT d.visitor_id) AS share
FROM days d LEFT JOIN days n ON n.visitor_id = d.visitor_id AND n.day BETWEEN d.day + 1 AND d.day + 7
GROUP BY d.day"""

WEBLOG_CONVERSION_BY_SOURCE_SQL = "WITH " + VISITS_CTE + """,
marked AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS brk
  FROM visits WINDOW w AS (PARTITION BY visitor_id ORDER BY event_time)
),
numbered AS (
  SELECT *, SUM(brk) OVER (PARTITION BY visitor_id ORDER BY event_time, brk DESC ROWS UNBOUNDED PRECEDING) AS sid FROM marked
),
sessions AS (
  SELECT min({'t': event_time, 'r': coalesce(referrer, '')}).r AS referrer,
         bool_or(coalesce(method = 'POST' AND response_code < 400 AND split_part(endpoint, '?', 1) = '/checkout', false)) AS converted
  FROM numbered GROUP BY visitor_id, sid
)
SELECT coalesce(nullif(lower(regexp_extract(referrer, '://([^/?#]*)', 1)), ''), 'direct') AS source,
       COUNT(*) AS sessions, COUNT(*) FILTER (WHERE converted) AS converted, COUNT(*) FILTER (WHERE converted) / COUNT(*) AS rate
FROM sessions GROUP BY 1"""

WEBLOG_PAGE_FLOW_SQL = "WITH " + VISITS_CTE + """,
paged AS (SELECT visitor_id, event_time, split_part(endpoint, '?', 1) AS page FROM visits),
followed AS (
  SELECT page, lead(page) OVER w AS next_page, epoch_us(lead(event_time) OVER w) - epoch_us(event_time) AS pause
  FROM paged WINDOW w AS (PARTITION BY visitor_id ORDER BY event_time, page)
),
moves AS (
  SELECT page AS from_page, CASE WHEN pause <= 1800000000 THEN next_page END AS to_page, COUNT(*) AS moves
  FROM followed GROUP BY 1, 2
)
SELECT from_page, to_page, moves, moves / SUM(moves) OVER (PARTITION BY from_page) AS share FROM moves"""
