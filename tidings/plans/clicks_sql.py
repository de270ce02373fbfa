"""Reference SQL (DuckDB dialect) for the click-model data queries.

Day D is the newest day with exposures; the as-of lookups are written as
plain inequality joins, which is fine for small inputs only.
"""

_SPACE = "' ' || chr(9) || chr(13) || chr(10)"

PARSED_CTE = f"""
s AS (SELECT day, string_split(trim(line, {_SPACE}), chr(9)) AS f FROM sample_lines),
parsed AS (
    SELECT day, f[1] AS request_id, f[2] AS label,
           list_transform(list_filter(f[3:], lambda x: x <> '' AND contains(x, ':')),
               lambda x: struct_pack(name := substr(x, 1, length(x) - length(split_part(x, ':', -1)) - 1),
                                     value := TRY_CAST(split_part(x, ':', -1) AS DOUBLE))) AS features
    FROM s WHERE len(f) >= 2
)"""

PARSE_SAMPLES_SQL = f"WITH {PARSED_CTE} SELECT day, request_id, label, features FROM parsed"

FEATURE_COUNTS_SQL = f"""WITH {PARSED_CTE}
SELECT f.name AS name, count(*) AS n FROM (SELECT unnest(features) AS f FROM parsed) GROUP BY f.name"""

FEATURE_COVERAGE_SQL = f"""WITH {PARSED_CTE},
x AS (SELECT label = '1' AS pos, unnest(features) AS f FROM parsed)
SELECT f.name AS name, false AS is_total,
       count(*) FILTER (WHERE pos) AS n_pos, count(*) FILTER (WHERE NOT pos) AS n_neg,
       count(*) FILTER (WHERE pos AND f.value > 0) AS pos_gt0, count(*) FILTER (WHERE NOT pos AND f.value > 0) AS neg_gt0
FROM x GROUP BY f.name
UNION ALL
SELECT 'total', true, count(*), count(*), count(*), count(*) FROM parsed"""

DICTIONARY_CTE = f"""{PARSED_CTE},
names AS (SELECT DISTINCT f.name AS name FROM (SELECT unnest(features) AS f FROM parsed)),
dict AS (
    SELECT o.name, o.id, false AS is_new, o.name IN (SELECT name FROM names) AS used FROM feature_dictionary o
    UNION ALL
    SELECT name, (SELECT coalesce(max(id), 0) FROM feature_dictionary) + row_number() OVER (ORDER BY name),
           true, true
    FROM names WHERE name NOT IN (SELECT name FROM feature_dictionary)
)"""

EXTEND_DICTIONARY_SQL = f"WITH {DICTIONARY_CTE} SELECT name, id, is_new, used FROM dict"

ENCODE_SAMPLES_SQL = f"""WITH {DICTIONARY_CTE},
p AS (SELECT row_number() OVER () AS rid, * FROM parsed),
e AS (SELECT rid, unnest(range(1, len(features) + 1)) AS pos, unnest(features) AS f FROM p),
enc AS (
    SELECT e.rid, list(struct_pack(id := d.id, value := e.f.value) ORDER BY e.pos) AS features
    FROM e JOIN dict d ON d.name = e.f.name GROUP BY e.rid
)
SELECT p.day, p.label, coalesce(enc.features, []) AS features FROM p LEFT JOIN enc USING (rid)"""


def labelled_cte(first_offset: int, last_offset: int = 0) -> str:
    """Exposures of days D-first_offset..D-last_offset with dump, label and ranking score."""
    return f"""
d AS (SELECT CAST(max(event_ts) AS DATE) AS day FROM session_log WHERE event_type = 'expose'),
e AS (
    SELECT DISTINCT ON (event_id) * FROM session_log
    WHERE event_type = 'expose'
      AND CAST(event_ts AS DATE) BETWEEN (SELECT day FROM d) - {first_offset} AND (SELECT day FROM d) - {last_offset}
),
cand AS (
    SELECT e.event_id, f.dump_id, f.request_id, f.features,
           row_number() OVER (PARTITION BY e.event_id ORDER BY f.dumped_at DESC, f.dump_id DESC) AS rn
    FROM e JOIN feature_dumps f ON f.user_id = e.user_id AND f.item_id = e.item_id
         AND f.dumped_at <= e.event_ts AND f.dumped_at >= date_trunc('day', e.event_ts) - INTERVAL 2 DAY
),
labelled AS (
    SELECT CAST(e.event_ts AS DATE) AS day, e.event_id, c.request_id, e.user_id, e.item_id,
           CASE WHEN EXISTS (
               SELECT 1 FROM session_log k
               WHERE k.event_type = 'click' AND k.user_id = e.user_id AND k.item_id = e.item_id
                 AND k.event_ts > e.event_ts AND k.event_ts <= e.event_ts + INTERVAL 86400 SECOND)
           THEN '1' ELSE '0' END AS label,
           c.features, e.event_ts, e.platform, e.rank_score
    FROM e JOIN cand c ON c.event_id = e.event_id AND c.rn = 1
)"""


LABEL_IMPRESSIONS_SQL = f"""WITH {labelled_cte(0)}
SELECT day, event_id, request_id, user_id, item_id, label, features FROM labelled"""

DENSE_FEATURES_SQL = f"""WITH {labelled_cte(0)},
b AS (SELECT user_id, day, min(rank_score) AS lo, max(rank_score) AS hi FROM labelled GROUP BY user_id, day)
SELECT l.event_id,
       CASE WHEN l.rank_score IS NULL THEN NULL WHEN b.hi = b.lo THEN 0.0
            ELSE (l.rank_score - b.lo) / (b.hi - b.lo) END AS norm_score,
       CASE WHEN list_filter(l.features, lambda f: f.name = 'i:age_h')[1].value >= 0
            THEN ln(1 + list_filter(l.features, lambda f: f.name = 'i:age_h')[1].value) END AS log_age,
       CAST(hour(l.event_ts) AS INTEGER) AS hour
FROM labelled l JOIN b USING (user_id, day)"""

ROLLING_SPLIT_SQL = f"""WITH {labelled_cte(2)}
SELECT day, event_id, CASE WHEN day = (SELECT day FROM d) THEN 'test' ELSE 'train' END AS set FROM labelled"""

CLICK_AUC_SQL = f"""WITH {labelled_cte(0)},
s AS (SELECT platform, rank_score AS score, label = '1' AS pos FROM labelled WHERE rank_score IS NOT NULL),
g AS (SELECT platform, count(*) FILTER (WHERE pos) AS n_pos, count(*) FILTER (WHERE NOT pos) AS n_neg FROM s GROUP BY platform),
w AS (
    SELECT p.platform, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins
    FROM s p JOIN s n ON p.platform IS NOT DISTINCT FROM n.platform AND p.pos AND NOT n.pos
    GROUP BY p.platform
)
SELECT g.platform, g.n_pos, g.n_neg,
       CASE WHEN g.n_pos > 0 AND g.n_neg > 0 THEN coalesce(w.wins, 0) / (g.n_pos * g.n_neg) END AS auc
FROM g LEFT JOIN w ON g.platform IS NOT DISTINCT FROM w.platform"""


FEATURE_DRIFT_SQL = f"""WITH {PARSED_CTE},
samples AS (
    SELECT 'old' AS side, row_number() OVER () AS n, features FROM parsed
    UNION ALL SELECT 'new', dump_id, features FROM feature_dumps
),
f AS (SELECT side, n, unnest(features, recursive := true) FROM samples),
shares AS (
    SELECT name, count(DISTINCT n) FILTER (WHERE side = 'old') / greatest((SELECT count(*) FROM parsed), 1) AS old_share,
           count(DISTINCT n) FILTER (WHERE side = 'new') / greatest((SELECT count(*) FROM feature_dumps), 1) AS new_share
    FROM f WHERE name IS NOT NULL GROUP BY name
),
below AS (
    SELECT DISTINCT name,
           count(*) FILTER (WHERE side = 'old') OVER upto / nullif(count(*) FILTER (WHERE side = 'old') OVER whole, 0) AS a,
           count(*) FILTER (WHERE side = 'new') OVER upto / nullif(count(*) FILTER (WHERE side = 'new') OVER whole, 0) AS b
    FROM f WHERE value IS NOT NULL AND NOT isnan(value)
    WINDOW upto AS (PARTITION BY name ORDER BY value), whole AS (PARTITION BY name)
)
SELECT name, old_share, new_share, max(abs(a - b)) AS shift FROM shares LEFT JOIN below USING (name) GROUP BY ALL"""
