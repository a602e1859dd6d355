"""DuckDB statements that state what the download reports return."""

MONTHLY_DOWNLOADS_SQL = """
WITH p AS (SELECT file.project AS project, COUNT(*) AS n FROM pkg_downloads GROUP BY 1
           ORDER BY n DESC, project COLLATE "binary" LIMIT 1)
SELECT substr(table_suffix, 1, 6) AS month, COUNT(*) AS num_downloads
FROM pkg_downloads WHERE file.project = (SELECT project FROM p) AND table_suffix BETWEEN '20231201' AND '20240620'
GROUP BY 1 ORDER BY 1 DESC"""

DOWNLOADS_BY_PROJECT_MONTH_SQL = """
SELECT file.project AS project, substr(table_suffix, 1, 6) AS month, COUNT(*) AS downloads,
       COUNT(DISTINCT country_code) AS countries
FROM pkg_downloads GROUP BY 1, 2"""

DOWNLOADS_COUNTRY_JOIN_SQL = """
SELECT c.cca3, COUNT(*) AS downloads FROM pkg_downloads d JOIN country_codes c ON d.country_code = c.cca2 GROUP BY 1"""

INSTALLER_SHARE_BY_MONTH_SQL = """
WITH g AS (SELECT substr(table_suffix, 1, 6) AS month, details.installer.name AS installer, COUNT(*) AS downloads
           FROM pkg_downloads GROUP BY 1, 2)
SELECT month, installer, downloads, downloads / SUM(downloads) OVER (PARTITION BY month) AS share FROM g"""

DOWNLOADS_DAILY_TREND_SQL = """
WITH days AS (
    SELECT file.project AS project, CAST(download_time AS DATE) AS day, count(*) AS downloads FROM pkg_downloads GROUP BY ALL
)
SELECT project, day, downloads, CAST(sum(downloads) OVER week AS BIGINT) AS week,
       sum(downloads) OVER week / sum(downloads) OVER before AS growth
FROM days
WINDOW week AS (PARTITION BY project ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW),
       before AS (PARTITION BY project ORDER BY day RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING)
"""
