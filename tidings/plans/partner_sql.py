"""Reference SQL (DuckDB dialect) for the partner feed queries."""

_WS = "' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)"

READ_PARTNER_LINES_SQL = f"""
WITH s AS (SELECT file_no, line_no, string_split(trim(line, {_WS}), chr(9)) AS f FROM partner_articles)
SELECT file_no, line_no, f[1] AS article_id, f[2] AS title, f[3] AS body FROM s WHERE len(f) >= 3"""

PARTNER_TEXT_SQL = f"""
WITH s AS (SELECT file_no, line_no, string_split(trim(line, {_WS}), chr(9)) AS f FROM partner_articles)
SELECT file_no, line_no, f[1] AS article_id, f[2] || ' ' || regexp_replace(f[3], '<[^>]+>', '', 'g') AS text
FROM s WHERE len(f) >= 3"""
