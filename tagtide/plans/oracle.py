"""Reference SQL for DuckDB, stating what each job returns.

Each constant is one DuckDB query over the input tables registered as views
under their own names (``post_lines``, ``event_lines``, ``stat_lines``,
``tag_groups``). The SQL is written from the job descriptions, independently of
the Spark expressions, and the tests compare every job with it. Jobs whose
result cannot be stated exactly (sketch estimates, file round trips, streams,
the full refresh, the wide chart table) have no entry.
"""

from __future__ import annotations

# ---- expression helpers (DuckDB dialect) ------------------------------------


def _trim(x: str) -> str:
    # remove U+0000..U+0020 at both ends
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _attr(v: str, name: str) -> str:
    return f"(CASE WHEN regexp_matches({v}, '{name}=\"[^\"]*\"') THEN regexp_extract({v}, '{name}=\"([^\"]*)\"', 1) END)"


def _strict_long(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN coalesce(try_cast({x} AS BIGINT), 0) ELSE 0 END)"


_NUMBER = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _whole_long(x: str) -> str:
    t = _trim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS BIGINT) "
        f"WHEN regexp_full_match({t}, {_NUMBER}) AND try_cast({t} AS DOUBLE) = floor(try_cast({t} AS DOUBLE)) "
        f"AND abs(try_cast({t} AS DOUBLE)) < 9.2e18 THEN CAST(try_cast({t} AS DOUBLE) AS BIGINT) END)"
    )


def _finite_double(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_full_match({t}, {_NUMBER}) AND isfinite(try_cast({t} AS DOUBLE)) THEN try_cast({t} AS DOUBLE) END)"


def _tags(raw: str) -> str:
    u = _trim(f"replace(replace(replace({raw}, '&lt;', '<'), '&gt;', '>'), '&amp;', '&')")
    each = "lambda x: lower(" + _trim("x") + ")"
    return (
        f"(CASE WHEN {raw} IS NULL OR {raw} = '' THEN []::VARCHAR[] "
        f"WHEN contains({u}, '<') AND contains({u}, '>') "
        f"THEN list_filter(list_transform(regexp_extract_all({u}, '<([^>]+)>', 1), {each}), lambda x: x <> '') "
        f"ELSE list_filter(list_transform(string_split({u}, '|'), {each}), lambda x: x <> '') END)"
    )


def _avg6(total: str, count: str) -> str:
    return f"(sign({total}) * ((2 * abs({total}::HUGEINT) * 1000000 + {count}) // (2 * {count})))::DOUBLE / 1000000"


_NA = "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"

# ---- shared stages ------------------------------------------------------------

_DUMP_QUESTIONS = f"""
rowlines AS (
  SELECT line_no, value AS v FROM post_lines WHERE starts_with({_trim('value')}, '<row')
),
attrs AS (
  SELECT line_no, {_attr('v', 'Id')} AS id, {_attr('v', 'PostTypeId')} AS pt, {_attr('v', 'CreationDate')} AS cd,
         {_attr('v', 'Score')} AS sc, {_attr('v', 'AnswerCount')} AS ac, {_attr('v', 'ViewCount')} AS vc,
         {_attr('v', 'Tags')} AS tg
  FROM rowlines
),
questions AS (
  SELECT line_no, id AS post_id, substr(cd, 1, 4) AS year,
         {_strict_long(_trim('sc'))} AS score, {_strict_long(_trim('ac'))} AS answers,
         {_strict_long(_trim('vc'))} AS views, {_tags('tg')} AS tags
  FROM attrs WHERE pt = '1' AND id IS NOT NULL AND length(cd) >= 4
)"""

_DUMP_EVENTS = (
    _DUMP_QUESTIONS
    + """,
events AS (
  SELECT unnest(tags) AS tag, year, post_id, score, answers, views FROM questions
)"""
)


def stats_of_events(events: str) -> str:
    return f"""
stats AS (
  SELECT year, tag, count, total_views, total_score, total_answers,
         {_avg6('total_views', 'count')} AS avg_views, {_avg6('total_score', 'count')} AS avg_score,
         {_avg6('total_answers', 'count')} AS avg_answers
  FROM (SELECT year, tag, count(*)::BIGINT AS count, sum(views)::BIGINT AS total_views,
               sum(score)::BIGINT AS total_score, sum(answers)::BIGINT AS total_answers
        FROM {events} GROUP BY year, tag)
)"""


_CLEAN_OF_STATS = f"""
clean AS (
  SELECT CAST(y AS INTEGER) AS year, tag, count, total_views, total_score, total_answers, avg_views, avg_score, avg_answers
  FROM (SELECT *, {_whole_long('year')} AS y FROM stats WHERE tag IS NOT NULL AND tag NOT IN {_NA})
  WHERE y BETWEEN 2008 AND 2024 AND count >= 10
)"""

_DUMP_CLEAN = "WITH " + _DUMP_EVENTS + "," + stats_of_events("events") + "," + _CLEAN_OF_STATS

EVENT_LINES_TYPED_SQL = f"""
WITH f AS (
  SELECT CASE WHEN {_trim('value')} = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array({_trim('value')}, '[ \\t\\n\\x0B\\f\\r]+') END AS f
  FROM event_lines
)
SELECT f[1] AS tag, f[2] AS year, f[3] AS post_id, {_strict_long('f[4]')} AS score,
       {_strict_long('f[5]')} AS answers, {_strict_long('f[6]')} AS views
FROM f WHERE len(f) >= 6"""

_EVENT_STATS = "WITH typed AS (" + EVENT_LINES_TYPED_SQL + ")," + stats_of_events("typed")

_RAW_STATS = f"""
raw AS (
  SELECT value, f[1] AS year, f[2] AS tag, f[3] AS count, f[4] AS total_views, f[5] AS total_score,
         f[6] AS total_answers, f[7] AS avg_views, f[8] AS avg_score, f[9] AS avg_answers
  FROM (SELECT value, string_split(regexp_replace(value, '\\r$', ''), chr(9)) AS f FROM stat_lines
        WHERE regexp_replace(value, '\\r$', '') <> '')
),
typed AS (
  SELECT *, {_whole_long('year')} AS y, {_whole_long('count')} AS c FROM raw
)"""


def _clean_lines_sql(markers: str) -> str:
    missing = " OR ".join(f"{c} IS NULL OR {c} IN {markers}" for c in ("year", "tag", "count"))
    return (
        "WITH "
        + _RAW_STATS
        + f"""
SELECT CAST(y AS INTEGER) AS year, tag, c AS count, {_whole_long('total_views')} AS total_views,
       {_whole_long('total_score')} AS total_score, {_whole_long('total_answers')} AS total_answers,
       {_finite_double('avg_views')} AS avg_views, {_finite_double('avg_score')} AS avg_score,
       {_finite_double('avg_answers')} AS avg_answers
FROM typed
WHERE NOT ({missing}) AND y IS NOT NULL AND c IS NOT NULL AND y BETWEEN 2008 AND 2024 AND c >= 10"""
    )


# ---- queries --------------------------------------------------------------------

TAG_EVENTS_FROM_DUMP_SQL = "WITH " + _DUMP_EVENTS + "\nSELECT * FROM events"

YEARLY_STATS_FROM_DUMP_SQL = "WITH " + _DUMP_EVENTS + "," + stats_of_events("events") + "\nSELECT * FROM stats"

_TOP20 = """
SELECT year, rank, tag, count, total_views, total_score, total_answers FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY count DESC, total_views DESC, tag) AS INTEGER) AS rank
  FROM {src}) WHERE rank <= 20"""

TAG_LEADERBOARD_SQL = "WITH " + _DUMP_EVENTS + "," + stats_of_events("events") + _TOP20.format(src="stats")

DUMP_ATTRIBUTES_SQL = f"""
SELECT line_no, {_attr('value', 'Id')} AS id, {_attr('value', 'PostTypeId')} AS post_type_id,
       {_attr('value', 'CreationDate')} AS creation_date, {_attr('value', 'Score')} AS score,
       {_attr('value', 'AnswerCount')} AS answer_count, {_attr('value', 'ViewCount')} AS view_count,
       {_attr('value', 'Tags')} AS tags
FROM post_lines WHERE starts_with({_trim('value')}, '<row')"""

QUESTION_TAGS_SQL = (
    "WITH " + _DUMP_QUESTIONS + "\nSELECT line_no, post_id, year, tags, CAST(len(tags) AS INTEGER) AS n_tags FROM questions"
)

DUMP_REJECTS_SQL = f"""
WITH a AS (
  SELECT line_no, starts_with({_trim('value')}, '<row') AS is_row, {_attr('value', 'PostTypeId')} AS pt,
         {_attr('value', 'Id')} AS id, {_attr('value', 'CreationDate')} AS cd, {_attr('value', 'Tags')} AS tg
  FROM post_lines
)
SELECT line_no, CASE
    WHEN NOT is_row THEN 'not_row'
    WHEN pt IS NULL OR pt <> '1' THEN 'not_question'
    WHEN id IS NULL THEN 'no_id'
    WHEN cd IS NULL OR length(cd) < 4 THEN 'short_date'
    ELSE 'no_tags' END AS reason
FROM a
WHERE NOT is_row OR pt IS NULL OR pt <> '1' OR id IS NULL OR cd IS NULL OR length(cd) < 4 OR len({_tags('tg')}) = 0"""

CLEAN_DUMP_STATS_SQL = _DUMP_CLEAN + "\nSELECT * FROM clean"

EVENT_LINE_REJECTS_SQL = f"""
SELECT value, CAST(CASE WHEN {_trim('value')} = '' THEN 0
                        ELSE len(regexp_split_to_array({_trim('value')}, '[ \\t\\n\\x0B\\f\\r]+')) END AS INTEGER) AS n_fields
FROM event_lines WHERE n_fields < 6"""

YEARLY_STATS_FROM_EVENTS_SQL = _EVENT_STATS + "\nSELECT * FROM stats"

LEADERBOARD_FROM_EVENTS_SQL = _EVENT_STATS + _TOP20.format(src="stats")

CLEAN_EVENT_STATS_SQL = _EVENT_STATS + "," + _CLEAN_OF_STATS + "\nSELECT * FROM clean"

TOP_TAGS_FROM_STATS_SQL = (
    f"""
WITH f AS (SELECT string_split(regexp_replace(regexp_replace(value, '\\r$', ''), '\\t+$', ''), chr(9)) AS f FROM stat_lines),
totals AS (
  SELECT f[1] AS year, f[2] AS tag, {_strict_long('f[3]')} AS count, {_strict_long('f[4]')} AS total_views,
         {_strict_long('f[5]')} AS total_score, {_strict_long('f[6]')} AS total_answers
  FROM f WHERE len(f) >= 9 AND f[6] <> ''
)"""
    + _TOP20.format(src="totals")
)

CLEAN_YEARLY_STATS_SQL = _clean_lines_sql(_NA)

CLEAN_YEARLY_STATS_KEEP_NA_SQL = _clean_lines_sql("('')")

CLEAN_PROFILE_SQL = (
    "WITH c AS ("
    + CLEAN_YEARLY_STATS_SQL
    + ")\nSELECT count(*)::BIGINT AS n_rows, coalesce((SELECT list(year ORDER BY year) FROM "
    "(SELECT DISTINCT year FROM c ORDER BY year LIMIT 5)), []::INTEGER[]) AS first_years FROM c"
)

CLEAN_STATS_REJECTS_SQL = (
    "WITH "
    + _RAW_STATS
    + f"""
SELECT value, CASE
    WHEN year IS NULL OR year IN {_NA} OR tag IS NULL OR tag IN {_NA} OR count IS NULL OR count IN {_NA} THEN 'missing_key'
    WHEN y IS NULL OR c IS NULL THEN 'bad_number'
    WHEN y NOT BETWEEN 2008 AND 2024 THEN 'year_out_of_range'
    ELSE 'low_count' END AS reason
FROM typed
WHERE year IS NULL OR year IN {_NA} OR tag IS NULL OR tag IN {_NA} OR count IS NULL OR count IN {_NA}
   OR y IS NULL OR c IS NULL OR y NOT BETWEEN 2008 AND 2024 OR c < 10"""
)

# ---- reports over the dump's clean statistics ------------------------------------

_POP = (
    _DUMP_CLEAN
    + """,
totals AS (SELECT year, sum(count)::BIGINT AS total_year_count FROM clean GROUP BY year),
pop AS (SELECT c.year, c.tag, c.count, t.total_year_count, c.count / t.total_year_count AS popularity
        FROM clean c JOIN totals t USING (year)),
groups AS (SELECT DISTINCT group_name, tag FROM tag_groups),
present AS (SELECT DISTINCT tag FROM clean),
found AS (SELECT g.group_name, g.tag FROM groups g JOIN present p USING (tag)),
grows AS (SELECT g.group_name, p.year, p.tag, p.count, p.popularity FROM pop p JOIN groups g USING (tag)),
gyears AS (SELECT DISTINCT group_name, year FROM grows),
gfound AS (SELECT DISTINCT group_name, tag FROM grows),
grid AS (SELECT f.group_name, y.year, f.tag, coalesce(r.popularity, 0.0) AS popularity
         FROM gfound f JOIN gyears y USING (group_name)
         LEFT JOIN grows r ON r.group_name = f.group_name AND r.year = y.year AND r.tag = f.tag),
summ AS (
  SELECT group_name, tag, min(year) AS first_year, max(year) AS last_year,
         arg_min(popularity, year) AS popularity_first, arg_max(popularity, year) AS popularity_last,
         max(popularity) AS peak_popularity,
         min(year) FILTER (WHERE popularity = pk) AS peak_year
  FROM (SELECT *, max(popularity) OVER (PARTITION BY group_name, tag) AS pk FROM grows)
  GROUP BY group_name, tag
),
summary AS (
  SELECT group_name, tag, first_year, last_year, popularity_first, popularity_last,
         popularity_last - popularity_first AS absolute_change,
         CASE WHEN popularity_first > 0 THEN (popularity_last - popularity_first) / popularity_first * 100 END AS relative_change_pct,
         peak_year, peak_popularity,
         CAST(row_number() OVER (PARTITION BY group_name ORDER BY popularity_last - popularity_first DESC, tag) AS INTEGER) AS change_rank
  FROM summ
),
moments AS (
  SELECT a.group_name, a.tag AS tag_a, b.tag AS tag_b, covar_pop(a.popularity, b.popularity) AS cov,
         var_pop(a.popularity) AS vx, var_pop(b.popularity) AS vy
  FROM grid a JOIN grid b ON a.group_name = b.group_name AND a.year = b.year
  GROUP BY ALL
),
corr AS (
  SELECT group_name, tag_a, tag_b,
         CASE WHEN vx > 0 AND vy > 0 THEN (CASE WHEN tag_a = tag_b THEN 1.0 ELSE greatest(-1.0, least(1.0, cov / sqrt(vx * vy))) END) END AS corr
  FROM moments
)"""
)


def _with_groups(groups_sql: str) -> str:
    """The report stages with ``tag_groups`` replaced by the given request rows."""
    return _POP.replace("FROM tag_groups", f"FROM ({groups_sql})")


def _preset(name: str, tags: tuple[str, ...]) -> str:
    values = ", ".join(f"('{name}', {i}, '{t}')" for i, t in enumerate(tags, start=1))
    return f"SELECT * FROM (VALUES {values}) v(group_name, position, tag)"


_SUMMARY_COLS = (
    "tag, first_year, last_year, popularity_first, popularity_last, absolute_change, relative_change_pct, "
    "peak_year, peak_popularity, change_rank"
)

TAG_POPULARITY_SQL = _POP + "\nSELECT * FROM pop"
YEAR_TOTALS_SQL = _POP + "\nSELECT * FROM totals"
DISTINCT_TAGS_SQL = _POP + "\nSELECT * FROM present"
POPULARITY_PREVIEW_SQL = _POP + "\nSELECT * FROM pop ORDER BY year, tag LIMIT 5"
ALL_TAG_SUMMARY_SQL = (
    _with_groups("SELECT 'all' AS group_name, 0 AS position, tag FROM (SELECT DISTINCT tag FROM clean)")
    + f"\nSELECT {_SUMMARY_COLS} FROM summary"
)
GROUP_ROWS_SQL = _POP + "\nSELECT * FROM grows"
GROUP_COUNTS_SQL = _POP + "\nSELECT group_name, year, sum(count)::BIGINT AS group_count FROM grows GROUP BY ALL"
GROUP_SHARE_SQL = (
    _POP
    + """
SELECT group_name, year, group_count, total_year_count AS total_count, group_count / total_year_count AS share
FROM (SELECT group_name, year, sum(count)::BIGINT AS group_count FROM grows GROUP BY ALL) JOIN totals USING (year)"""
)
GROUP_SPLIT_SQL = (
    _POP
    + """
SELECT n.group_name, t.year, t.total_year_count - coalesce(g.gc, 0) AS other_count, coalesce(g.gc, 0)::BIGINT AS group_count,
       t.total_year_count AS total, coalesce(g.gc, 0) / t.total_year_count AS share
FROM (SELECT DISTINCT group_name FROM tag_groups) n JOIN totals t ON true
LEFT JOIN (SELECT group_name, year, sum(count)::BIGINT AS gc FROM grows GROUP BY ALL) g
  ON g.group_name = n.group_name AND g.year = t.year"""
)
GROUP_HEAD_TO_HEAD_SQL = (
    _POP
    + """,
taking AS (SELECT group_name FROM groups GROUP BY group_name
           HAVING count(*) = (SELECT count(*) FROM found f WHERE f.group_name = groups.group_name)),
h AS (SELECT * FROM grows WHERE group_name IN (SELECT group_name FROM taking)),
hy AS (SELECT group_name, year, sum(count) AS gc FROM h GROUP BY ALL)
SELECT m.group_name, hy.year, m.tag, h.count / hy.gc AS share
FROM (SELECT * FROM groups WHERE group_name IN (SELECT group_name FROM taking)) m
JOIN hy USING (group_name)
LEFT JOIN h ON h.group_name = m.group_name AND h.year = hy.year AND h.tag = m.tag"""
)
GROUP_TREND_GRID_SQL = _POP + "\nSELECT * FROM grid"
GROUP_TAG_SUMMARY_SQL = _POP + f"\nSELECT group_name, {_SUMMARY_COLS} FROM summary"
GROUP_CORRELATION_SQL = _POP + "\nSELECT * FROM corr"
TAG_COVERAGE_SQL = (
    _POP + "\nSELECT group_name, position, tag, tag IN (SELECT tag FROM present) AS found FROM tag_groups"
)
AI_TAG_COVERAGE_SQL = (
    _POP
    + "\nSELECT group_name AS tag_group, position, tag, tag IN (SELECT tag FROM present) AS found FROM tag_groups "
    "WHERE group_name IN ('ai_core', 'ai_python_stack', 'ai_llm')"
)
_AI_TAGS = (
    "(SELECT DISTINCT tag FROM tag_groups WHERE group_name IN ('ai_core', 'ai_python_stack', 'ai_llm') "
    "AND tag IN (SELECT tag FROM present))"
)
UNION_AI_TAGS_SQL = _POP + f"\nSELECT * FROM {_AI_TAGS}"
FLAG_AI_ROWS_SQL = _POP + f"\nSELECT year, tag, count, tag IN {_AI_TAGS} AS is_ai FROM clean"
AI_SHARE_SQL = (
    _POP
    + f""",
flagged AS (SELECT year, tag, count, tag IN {_AI_TAGS} AS is_ai FROM clean),
ai AS (SELECT year, sum(CASE WHEN NOT is_ai THEN count ELSE 0 END)::BIGINT AS non_ai_count,
              sum(CASE WHEN is_ai THEN count ELSE 0 END)::BIGINT AS ai_count FROM flagged GROUP BY year)
SELECT year, non_ai_count, ai_count, non_ai_count + ai_count AS total, ai_count / (non_ai_count + ai_count) AS ai_share FROM ai"""
)
AI_SHARE_LATEST_SQL = AI_SHARE_SQL + "\nORDER BY year DESC LIMIT 5"
LLM_SHARE_SQL = (
    _POP
    + """
SELECT year, llm_count, total_year_count AS total_count, llm_count / total_year_count AS llm_share
FROM (SELECT year, sum(count)::BIGINT AS llm_count FROM grows WHERE group_name = 'ai_llm' GROUP BY year) JOIN totals USING (year)"""
)
LLM_SHARE_LATEST_SQL = LLM_SHARE_SQL + "\nORDER BY year DESC LIMIT 5"

_PYTHON_STACK = "SELECT group_name, position, tag FROM tag_groups WHERE group_name = 'ai_python_stack' UNION ALL SELECT 'ai_python_stack', 0, 'python'"
PYTHON_CORRELATION_SQL = _with_groups(_PYTHON_STACK) + "\nSELECT tag_b AS tag, corr FROM corr WHERE tag_a = 'python'"
PYTHON_CORRELATION_OTHERS_SQL = PYTHON_CORRELATION_SQL + " AND tag_b <> 'python'"


def _preset_trends(name: str, tags: tuple[str, ...]) -> str:
    return _with_groups(_preset(name, tags)) + "\nSELECT year, tag, popularity FROM grid"


def _preset_summary(name: str, tags: tuple[str, ...]) -> str:
    return _with_groups(_preset(name, tags)) + f"\nSELECT {_SUMMARY_COLS} FROM summary"


_CORE = ("python", "java", "javascript", "php", "c#")
_FRONTEND = ("reactjs", "angularjs", "vue.js")
_MOBILE = ("android", "ios", "kotlin", "swift", "flutter")
_ML = ("tensorflow", "keras", "pytorch", "scikit-learn")

CORE_LANGUAGES_TRENDS_SQL = _preset_trends("core_languages", _CORE)
CORE_LANGUAGES_SUMMARY_SQL = _preset_summary("core_languages", _CORE)
FRONTEND_FRAMEWORKS_TRENDS_SQL = _preset_trends("frontend_frameworks", _FRONTEND)
FRONTEND_FRAMEWORKS_SUMMARY_SQL = _preset_summary("frontend_frameworks", _FRONTEND)
MOBILE_ECOSYSTEM_TRENDS_SQL = _preset_trends("mobile_ecosystem", _MOBILE)
MOBILE_ECOSYSTEM_SUMMARY_SQL = _preset_summary("mobile_ecosystem", _MOBILE)
ML_FRAMEWORKS_TRENDS_SQL = _preset_trends("ml_frameworks", _ML)
ML_FRAMEWORKS_SUMMARY_SQL = _preset_summary("ml_frameworks", _ML)

REACT_SHARE_SQL = (
    _DUMP_CLEAN
    + """
SELECT year, sum(count) FILTER (WHERE tag = 'reactjs') / sum(count) AS react_share
FROM clean WHERE tag IN ('reactjs', 'angularjs', 'vue.js') GROUP BY year"""
)
REACT_SHARE_LATEST_SQL = REACT_SHARE_SQL + "\nORDER BY year DESC LIMIT 5"

TENSORFLOW_VS_PYTORCH_SQL = (
    _DUMP_CLEAN
    + """
SELECT year, sum(count) FILTER (WHERE tag = 'tensorflow') / sum(count) AS tf_share,
       sum(count) FILTER (WHERE tag = 'pytorch') / sum(count) AS pt_share
FROM clean WHERE tag IN ('tensorflow', 'pytorch')
  AND (SELECT count(DISTINCT tag) FROM clean WHERE tag IN ('tensorflow', 'pytorch')) = 2
GROUP BY year"""
)
PYTORCH_SHARE_LATEST_SQL = (
    "SELECT year, pt_share FROM (" + TENSORFLOW_VS_PYTORCH_SQL + ") ORDER BY year DESC LIMIT 5"
)

CLEAN_STATS_RELOAD_SQL = CLEAN_DUMP_STATS_SQL

TAG_YEAR_OVER_YEAR_SQL = (
    _DUMP_CLEAN
    + """,
p AS (SELECT year, tag, count / sum(count) OVER (PARTITION BY year) AS popularity FROM clean),
q AS (SELECT a.*, (SELECT max(b.year) FROM p b WHERE b.tag = a.tag AND b.year < a.year) AS previous_year FROM p a)
SELECT q.year, q.tag, q.popularity, q.previous_year, p.popularity AS previous_popularity,
       q.popularity - p.popularity AS absolute_change, (q.popularity - p.popularity) / p.popularity * 100 AS relative_change_pct
FROM q LEFT JOIN p ON p.tag = q.tag AND p.year = q.previous_year"""
)

# Each line's own Id, and whether a later line of the same kind of post has the same one.
_OWN_IDS = f"""
own AS (
  SELECT line_no, value, {_attr('value', 'PostTypeId')} AS kind, nullif({_attr('value', ' Id')}, '') AS own_id
  FROM post_lines
)"""

_LATEST_QUESTIONS = (
    _DUMP_QUESTIONS
    + ","
    + _OWN_IDS
    + """,
latest AS (
  SELECT line_no, own_id AS question_id, year, tags, score, answers, views FROM questions JOIN own USING (line_no)
  WHERE own_id IS NULL OR line_no IN (SELECT max(line_no) FROM questions JOIN own USING (line_no) GROUP BY own_id)
)"""
)

LATEST_QUESTIONS_SQL = "WITH " + _LATEST_QUESTIONS + "\nSELECT * FROM latest"

TAG_PAIRS_SQL = (
    "WITH "
    + _LATEST_QUESTIONS
    + """,
t AS (SELECT DISTINCT line_no, unnest(tags) AS tag FROM latest),
n AS (SELECT tag, count(*) AS n FROM t GROUP BY tag),
both_tags AS (
  SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both FROM t a JOIN t b ON a.line_no = b.line_no AND a.tag < b.tag GROUP BY ALL
)
SELECT tag_a, tag_b, n_both, a.n AS n_a, b.n AS n_b, n_both / (a.n + b.n - n_both) AS jaccard
FROM both_tags JOIN n a ON a.tag = tag_a JOIN n b ON b.tag = tag_b"""
)

TAG_ANSWER_ACTIVITY_SQL = (
    "WITH "
    + _LATEST_QUESTIONS
    + f""",
every_answer AS (
  SELECT own.*, {_attr('value', 'ParentId')} AS parent, substr({_attr('value', 'CreationDate')}, 1, 4) AS answer_year,
         {_strict_long(_trim(_attr('value', 'Score')))} AS answer_score
  FROM own JOIN rowlines USING (line_no) WHERE kind = '2' AND length({_attr('value', 'CreationDate')}) >= 4
),
answer AS (
  SELECT * FROM every_answer
  WHERE own_id IS NULL OR line_no IN (SELECT max(line_no) FROM every_answer GROUP BY own_id)
)
SELECT answer_year AS year, tag, count(*) AS n_answers, count(DISTINCT parent) AS n_questions, sum(answer_score)::BIGINT AS total_score
FROM answer JOIN (SELECT DISTINCT question_id, unnest(tags) AS tag FROM latest) ON question_id = parent
GROUP BY ALL"""
)

QUESTION_AS_ANSWERED_SQL = (
    "WITH "
    + _DUMP_QUESTIONS
    + ","
    + _OWN_IDS
    + f""",
version AS (SELECT line_no, own_id, tags, score, answers, views FROM questions JOIN own USING (line_no) WHERE own_id IS NOT NULL),
every_answer AS (
  SELECT line_no, own_id, {_attr('value', 'ParentId')} AS parent
  FROM own JOIN rowlines USING (line_no) WHERE kind = '2' AND length({_attr('value', 'CreationDate')}) >= 4
)
SELECT a.line_no, a.own_id AS answer_id, a.parent AS question_id, v.line_no AS question_line_no, v.tags, v.score, v.answers, v.views
FROM every_answer a LEFT JOIN version v
  ON v.line_no = (SELECT max(w.line_no) FROM version w WHERE w.own_id = a.parent AND w.line_no < a.line_no)
WHERE a.own_id IS NULL OR a.line_no IN (SELECT min(line_no) FROM every_answer GROUP BY own_id)"""
)

FREQUENT_TAG_SETS_SQL = (
    "WITH RECURSIVE "
    + _LATEST_QUESTIONS
    + """,
t AS (SELECT DISTINCT line_no, unnest(tags) AS tag FROM latest),
subsets AS (
  SELECT line_no, [tag] AS items, tag AS last_tag FROM t
  UNION ALL SELECT line_no, list_append(items, tag), tag FROM subsets JOIN t USING (line_no) WHERE tag > last_tag
),
frequent AS (SELECT items, count(*) AS n FROM subsets GROUP BY items HAVING count(*) >= 10),
rules AS (SELECT items, n AS n_set, unnest(items) AS consequent FROM frequent WHERE len(items) >= 3)
SELECT a.items AS antecedent, consequent, n_set, a.n AS n_antecedent, c.n AS n_consequent, n_set / a.n AS confidence,
       n_set / a.n * (SELECT count(*) FROM latest) / c.n AS lift
FROM rules r JOIN frequent a ON a.items = list_filter(r.items, lambda x: x <> consequent) JOIN frequent c ON c.items = [consequent]"""
)

MISSPELT_TAGS_SQL = (
    _DUMP_CLEAN
    + """,
n AS (SELECT tag, count(*) AS n FROM events GROUP BY tag)
SELECT a.tag, b.tag AS suggestion, a.n AS n_tag, b.n AS n_suggestion
FROM n a JOIN n b ON damerau_levenshtein(a.tag, b.tag) = 1 WHERE a.n < 10 AND b.tag IN (SELECT tag FROM clean)"""
)

_EXACT_TIME = r"'\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}'"


def date_millis_sql(date: str) -> str:
    return f"(CASE WHEN regexp_full_match({date}, {_EXACT_TIME}) THEN epoch_ms(try_cast({date} AS TIMESTAMP)) END)"


_ANSWER_DELAYS = (
    _LATEST_QUESTIONS
    + f""",
every_answer AS (
  SELECT line_no, own_id, {_attr('value', 'ParentId')} AS parent, {_attr('value', 'CreationDate')} AS created
  FROM own JOIN rowlines USING (line_no) WHERE kind = '2' AND length(created) >= 4
),
delays AS (
  SELECT a.line_no, a.own_id AS answer_id, parent AS question_id, substr(created, 1, 4) AS answer_year, latest.tags,
         {date_millis_sql('created')} - {date_millis_sql('attrs.cd')} AS delay_ms
  FROM every_answer a JOIN latest ON question_id = parent JOIN attrs ON attrs.line_no = latest.line_no
  WHERE (own_id IS NULL OR a.line_no IN (SELECT max(line_no) FROM every_answer GROUP BY own_id)) AND delay_ms IS NOT NULL
)"""
)

ANSWER_DELAY_QUANTILES_SQL = (
    "WITH "
    + _ANSWER_DELAYS
    + """,
each AS (SELECT DISTINCT line_no, answer_year AS year, unnest(tags) AS tag, delay_ms FROM delays)
SELECT year, tag, count(*) AS n_answers, quantile_disc(delay_ms, 0.5) AS median_ms, quantile_disc(delay_ms, 0.95) AS p95_ms
FROM each GROUP BY year, tag"""
)


def answer_delays_sql() -> str:
    """Delays of current answers, by line."""
    return f"WITH {_ANSWER_DELAYS} SELECT line_no, answer_id, question_id, delay_ms FROM delays"


TAG_USER_COHORTS_SQL = (
    "WITH "
    + _LATEST_QUESTIONS
    + f""",
active AS (
  SELECT DISTINCT unnest(tags) AS tag, {_attr('value', 'OwnerUserId')} AS who, year::INTEGER AS year
  FROM latest JOIN post_lines USING (line_no) WHERE regexp_full_match(year, '[0-9]{{4}}') AND {_attr('value', 'OwnerUserId')} <> ''
),
cohort AS (SELECT tag, who, min(year) AS cohort_year FROM active GROUP BY ALL),
n AS (SELECT tag, cohort_year, year, count(*) AS n_users FROM active JOIN cohort USING (tag, who) GROUP BY ALL),
size AS (SELECT tag, cohort_year, count(*) AS cohort_size FROM cohort GROUP BY ALL)
SELECT tag, cohort_year, year, n_users, cohort_size, n_users / cohort_size AS share FROM n JOIN size USING (tag, cohort_year)"""
)

DUMP_STATS_OVERFLOW_SQL = (
    "WITH "
    + _DUMP_EVENTS.replace("post_lines", "overflow_lines")
    + """,
sums AS (
  SELECT year, tag, unnest(['total_views', 'total_score', 'total_answers']) AS metric,
         unnest([sum(views::HUGEINT), sum(score::HUGEINT), sum(answers::HUGEINT)]) AS total
  FROM events GROUP BY year, tag
)
SELECT year, tag, metric, total::DECIMAL(38,0) AS exact_total FROM sums
WHERE total NOT BETWEEN -9223372036854775808 AND 9223372036854775807"""
)

INTAKE_AUDIT_SQL = f"""
WITH lines AS (
  SELECT 'post_lines' AS source, coalesce(reason, 'kept') AS outcome
  FROM post_lines LEFT JOIN ({DUMP_REJECTS_SQL}) USING (line_no)
  UNION ALL SELECT 'event_lines', 'malformed' FROM ({EVENT_LINE_REJECTS_SQL})
  UNION ALL SELECT 'event_lines', 'kept' FROM ({EVENT_LINES_TYPED_SQL})
  UNION ALL SELECT 'stat_lines', 'empty' FROM stat_lines WHERE regexp_replace(value, '\\r$', '') = ''
  UNION ALL SELECT 'stat_lines', reason FROM ({CLEAN_STATS_REJECTS_SQL})
  UNION ALL SELECT 'stat_lines', 'kept' FROM ({CLEAN_YEARLY_STATS_SQL})
)
SELECT source, outcome, count(*) AS n_lines FROM lines GROUP BY ALL"""


def _control_totals(archive: str, output: str, sql: str) -> str:
    sums = ", ".join(
        f"coalesce(sum({c}::HUGEINT), 0)::DECIMAL(38,0) AS {name}"
        for c, name in (("count", "total_count"), *[(c, c) for c in ("total_views", "total_score", "total_answers")])
    )
    return f"SELECT '{archive}' AS archive, '{output}' AS output, count(*) AS n_rows, {sums} FROM ({sql})"


HANDOFF_REFRESH_SQL = "\nUNION ALL ".join([
    _control_totals("event_lines", "yearly_stats", YEARLY_STATS_FROM_EVENTS_SQL),
    _control_totals("event_lines", "top_tags", LEADERBOARD_FROM_EVENTS_SQL),
    _control_totals("event_lines", "clean_stats", CLEAN_EVENT_STATS_SQL),
    _control_totals("stat_lines", "top_tags", TOP_TAGS_FROM_STATS_SQL),
    _control_totals("stat_lines", "clean_stats", CLEAN_YEARLY_STATS_SQL),
])


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for every job whose result SQL can state."""
    suffix = "_SQL"
    return {
        name[: -len(suffix)].lower(): sql
        for name, sql in globals().items()
        if name.endswith(suffix) and name.isupper() and not name.startswith("_")
    }
