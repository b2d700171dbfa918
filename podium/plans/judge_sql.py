"""DuckDB SQL stating what the judge queries return, used to test them.

Each constant is a complete query over ``topic_records`` or
``submission_log``. DuckDB lists are 1-based, so token ``i`` is
``tokens[i + 1]``. Ordered sums use ``list_reduce`` over the values sorted
by arrival, which adds them one at a time like the jobs do.
"""

# Decoded records: tokens only when the value is a JSON array of strings.
_DECODED = """
d AS (
    SELECT topic, "partition", "offset", "timestamp", value,
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)::JSON) = 'ARRAY'
                 AND coalesce(list_bool_and(list_transform(json_extract(decode(value)::JSON, '$[*]'),
                                                           lambda e: json_type(e) = 'VARCHAR')), true)
                THEN CAST(json_extract_string(decode(value)::JSON, '$[*]') AS VARCHAR[]) END AS tokens
    FROM topic_records
)"""

# Records before the first end marker of their (topic, partition).
_CUT = (
    "WITH "
    + _DECODED
    + """
, eofs AS (SELECT topic, "partition", min("offset") AS cut FROM d WHERE tokens[1] = 'EOF' GROUP BY topic, "partition")
, c AS (
    SELECT d.* FROM d LEFT JOIN eofs USING (topic, "partition")
    WHERE eofs.cut IS NULL OR d."offset" < eofs.cut
)
"""
)


def _is_long(x: str) -> str:
    return f"(coalesce(regexp_full_match({x}, '-?[0-9]+'), false) AND TRY_CAST({x} AS BIGINT) IS NOT NULL)"


_PROBLEMS = f"""
, problems AS (
    SELECT "partition", "offset", tokens[2] AS user_id, tokens[3] AS problem_id, tokens[4] AS category,
           tokens[5] AS difficulty, tokens[6] AS submission_id, tokens[7] AS status, tokens[8] AS language,
           CAST(tokens[9] AS BIGINT) AS runtime
    FROM c
    WHERE topic = 'judge-problems' AND tokens[1] = 'problem' AND len(tokens) >= 9
      AND {_is_long('tokens[9]')} AND TRY_CAST(tokens[9] AS BIGINT) <> 0
)
, languages AS (SELECT language, count(*) AS submissions FROM problems GROUP BY language)
, categories AS (
    SELECT category, count_if(status = 'Passed') AS passed, count(*) AS total,
           count_if(status = 'Passed')::DOUBLE / count(*)::DOUBLE AS pass_rate
    FROM problems GROUP BY category
)
"""

_COMPETITIONS = f"""
, competitions AS (
    SELECT "partition", "offset", tokens[2] AS competition_id, tokens[3] AS user_id, tokens[4] AS problem_id,
           tokens[5] AS category, tokens[6] AS difficulty, tokens[7] AS submission_id, tokens[8] AS status,
           tokens[9] AS language, CAST(tokens[10] AS BIGINT) AS runtime, CAST(tokens[11] AS BIGINT) AS time_taken
    FROM c
    WHERE topic = 'judge-competitions' AND tokens[1] = 'competition' AND len(tokens) >= 11
      AND {_is_long('tokens[10]')} AND {_is_long('tokens[11]')} AND TRY_CAST(tokens[10] AS BIGINT) <> 0
)
, points AS (
    SELECT "partition", "offset", competition_id, user_id,
           CAST(CASE status WHEN 'Passed' THEN 100 WHEN 'TLE' THEN 20 ELSE 0 END AS INTEGER) AS status_weight,
           CAST(CASE difficulty WHEN 'Easy' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END AS INTEGER) AS difficulty_weight,
           greatest(1.0e0, (1.0e0 + 10000.0e0 / runtime::DOUBLE) - 0.25e0 * time_taken::DOUBLE) AS bonus
    FROM competitions
)
, scored AS (SELECT *, (status_weight * difficulty_weight)::DOUBLE * bonus AS points FROM points)
, totals AS (
    SELECT competition_id, user_id,
           list_reduce(list_prepend(0.0e0, list(points ORDER BY "partition", "offset")), lambda a, x: a + x) AS total
    FROM scored GROUP BY competition_id, user_id
)
, board AS (SELECT competition_id, user_id, CAST(floor(total) AS BIGINT) AS points FROM totals)
"""

_USERS = f"""
, solutions AS (
    SELECT "partition", "offset", tokens[2] AS user_id, tokens[3] AS problem_id, tokens[4] AS submission_id,
           CAST(tokens[5] AS BIGINT) AS upvotes
    FROM c
    WHERE topic = 'judge-users' AND tokens[1] = 'solution' AND len(tokens) >= 5 AND {_is_long('tokens[5]')}
)
, upvotes AS (SELECT user_id, CAST(sum(upvotes) AS BIGINT) AS upvotes FROM solutions GROUP BY user_id)
, best AS (SELECT * FROM upvotes WHERE upvotes = (SELECT max(upvotes) FROM upvotes))
, submissions AS (
    SELECT "partition", "offset", tokens[1] AS kind,
           CASE WHEN tokens[1] = 'problem' THEN tokens[2] ELSE tokens[3] END AS user_id,
           CASE WHEN tokens[1] = 'problem' THEN tokens[7] ELSE tokens[8] END AS status,
           CASE WHEN tokens[1] = 'problem' THEN tokens[5] ELSE tokens[6] END AS difficulty,
           CAST(CASE WHEN tokens[1] = 'problem' THEN tokens[9] ELSE tokens[10] END AS BIGINT) AS runtime
    FROM c
    WHERE topic = 'judge-users' AND (
        (tokens[1] = 'problem' AND len(tokens) >= 9 AND {_is_long('tokens[9]')} AND TRY_CAST(tokens[9] AS BIGINT) <> 0)
     OR (tokens[1] = 'competition' AND len(tokens) >= 11 AND {_is_long('tokens[10]')} AND {_is_long('tokens[11]')}
         AND TRY_CAST(tokens[10] AS BIGINT) <> 0))
)
, deltas AS (
    SELECT "partition", "offset", user_id,
           32.0e0 * ((CASE status WHEN 'Passed' THEN 1.0e0 WHEN 'TLE' THEN 0.2e0 ELSE -0.3e0 END)
                     * (CASE difficulty WHEN 'Easy' THEN 0.3e0 WHEN 'Medium' THEN 0.7e0 ELSE 1.0e0 END))
           + 10000.0e0 / runtime::DOUBLE AS delta
    FROM submissions
)
, rating_sums AS (
    SELECT user_id,
           list_reduce(list_prepend(1200.0e0, list(delta ORDER BY "partition", "offset")), lambda a, x: a + x) AS total
    FROM deltas GROUP BY user_id
)
, ratings AS (SELECT user_id, CAST(floor(total) AS BIGINT) AS rating FROM rating_sums)
"""

DECODE_MESSAGES = "WITH " + _DECODED + ' SELECT topic, "partition", "offset", tokens FROM d'

UNTIL_EOF = _CUT + 'SELECT topic, "partition", "offset", "timestamp", value FROM c'

PROBLEM_EVENTS = _CUT + _PROBLEMS + "SELECT * FROM problems"
LANGUAGE_COUNTS = _CUT + _PROBLEMS + "SELECT * FROM languages"
CATEGORY_PASS_RATES = _CUT + _PROBLEMS + "SELECT * FROM categories"
MOST_USED_LANGUAGE = (
    _CUT + _PROBLEMS + "SELECT * FROM languages WHERE submissions = (SELECT max(submissions) FROM languages)"
)
MOST_DIFFICULT_CATEGORY = (
    _CUT + _PROBLEMS + "SELECT * FROM categories WHERE pass_rate = (SELECT min(pass_rate) FROM categories)"
)
PROBLEM_STATS_REPORT = (
    _CUT
    + _PROBLEMS
    + """
SELECT 'most_used_language' AS report, language AS item FROM languages
WHERE submissions = (SELECT max(submissions) FROM languages)
UNION ALL
SELECT 'most_difficult_category', category FROM categories WHERE pass_rate = (SELECT min(pass_rate) FROM categories)
"""
)

COMPETITION_EVENTS = _CUT + _COMPETITIONS + "SELECT * FROM competitions"
SUBMISSION_POINTS = _CUT + _COMPETITIONS + "SELECT * FROM scored"
COMPETITION_TOTALS = _CUT + _COMPETITIONS + "SELECT * FROM totals"
COMPETITION_LEADERBOARD = _CUT + _COMPETITIONS + "SELECT * FROM board"
COMPETITION_WINNERS = (
    _CUT
    + _COMPETITIONS
    + """
SELECT b.* FROM board b
JOIN (SELECT competition_id, max(points) AS points FROM board GROUP BY competition_id) w
  USING (competition_id, points)
"""
)

SOLUTION_EVENTS = _CUT + _USERS + "SELECT * FROM solutions"
CONTRIBUTOR_UPVOTES = _CUT + _USERS + "SELECT * FROM upvotes"
BEST_CONTRIBUTOR = _CUT + _USERS + "SELECT * FROM best"
UNIFIED_SUBMISSIONS = _CUT + _USERS + "SELECT * FROM submissions"
RATING_DELTA = _CUT + _USERS + "SELECT * FROM deltas"
RATING_TOTALS = _CUT + _USERS + "SELECT * FROM rating_sums"
USER_ELO_RATING = _CUT + _USERS + "SELECT * FROM ratings"
KEY_ORDERED_RESULTS = (
    _CUT
    + _USERS
    + "SELECT CAST(row_number() OVER (ORDER BY user_id) AS BIGINT) AS position, user_id, rating FROM ratings"
)
USER_REPORT = (
    _CUT
    + _USERS
    + """
SELECT coalesce(r.user_id, b.user_id) AS user_id, r.rating, b.user_id IS NOT NULL AS best_contributor
FROM ratings r FULL OUTER JOIN best b ON r.user_id = b.user_id
"""
)

# ---------------------------------------------------------------- the raw log

# Python's str.strip() white space, as an RE2 class.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

_LINES = f"""
WITH s AS (
    SELECT seq, source_file, line, regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS stripped
    FROM submission_log
), t AS (
    SELECT seq, source_file, line,
           CASE WHEN stripped = '' THEN [''] ELSE string_split(stripped, ' ') END AS tokens
    FROM s
), eofs AS (SELECT source_file, min(seq) AS cut FROM t WHERE tokens[1] = 'EOF' GROUP BY source_file)
, c AS (
    SELECT t.* FROM t LEFT JOIN eofs USING (source_file) WHERE eofs.cut IS NULL OR t.seq < eofs.cut
)
"""

ROUTE_SUBMISSION_LOG = (
    _LINES
    + """
SELECT seq, topic, tokens FROM t, (
    SELECT unnest(CASE WHEN tokens[1] = 'problem' THEN ['judge-problems', 'judge-users']
                       WHEN tokens[1] = 'competition' THEN ['judge-competitions', 'judge-users']
                       WHEN tokens[1] = 'solution' THEN ['judge-users']
                       ELSE ['judge-problems', 'judge-competitions', 'judge-users'] END) AS topic
)
"""
)

VALIDATE_SUBMISSION_LINES = (
    _LINES
    + f"""
, v AS (
    SELECT t.seq, t.tokens[1] AS kind,
        CASE
            WHEN t.seq = e.cut THEN 'eof'
            WHEN t.seq > e.cut THEN 'after_eof'
            WHEN coalesce(t.tokens[1] NOT IN ('problem', 'competition', 'solution'), true) THEN 'unknown_kind'
            WHEN (t.tokens[1] = 'problem' AND len(t.tokens) < 9) OR (t.tokens[1] = 'competition' AND len(t.tokens) < 11)
                 OR (t.tokens[1] = 'solution' AND len(t.tokens) < 5) THEN 'short_record'
            WHEN (t.tokens[1] = 'problem' AND NOT {_is_long('t.tokens[9]')})
                 OR (t.tokens[1] = 'competition' AND NOT ({_is_long('t.tokens[10]')} AND {_is_long('t.tokens[11]')}))
                 OR (t.tokens[1] = 'solution' AND NOT {_is_long('t.tokens[5]')}) THEN 'bad_number'
            WHEN (t.tokens[1] = 'problem' AND CAST(t.tokens[9] AS BIGINT) = 0)
                 OR (t.tokens[1] = 'competition' AND CAST(t.tokens[10] AS BIGINT) = 0) THEN 'zero_runtime'
        END AS reason
    FROM t LEFT JOIN eofs e USING (source_file)
)
SELECT seq, kind, reason IS NULL AS valid, reason FROM v
"""
)

LOG_TO_PROBLEM_STATS = (
    _LINES
    + f"""
, problems AS (
    SELECT tokens[4] AS category, tokens[7] AS status, tokens[8] AS language FROM c
    WHERE tokens[1] = 'problem' AND len(tokens) >= 9 AND {_is_long('tokens[9]')} AND TRY_CAST(tokens[9] AS BIGINT) <> 0
)
, languages AS (SELECT language, count(*) AS submissions FROM problems GROUP BY language)
, categories AS (
    SELECT category, count_if(status = 'Passed')::DOUBLE / count(*)::DOUBLE AS pass_rate
    FROM problems GROUP BY category
)
SELECT 'most_used_language' AS report, language AS item FROM languages
WHERE submissions = (SELECT max(submissions) FROM languages)
UNION ALL
SELECT 'most_difficult_category', category FROM categories WHERE pass_rate = (SELECT min(pass_rate) FROM categories)
"""
)

LOG_TO_COMPETITION_LEADERBOARD = (
    _LINES
    + f"""
, competitions AS (
    SELECT seq, tokens[2] AS competition_id, tokens[3] AS user_id, tokens[6] AS difficulty, tokens[8] AS status,
           CAST(tokens[10] AS BIGINT) AS runtime, CAST(tokens[11] AS BIGINT) AS time_taken
    FROM c
    WHERE tokens[1] = 'competition' AND len(tokens) >= 11 AND {_is_long('tokens[10]')} AND {_is_long('tokens[11]')}
      AND TRY_CAST(tokens[10] AS BIGINT) <> 0
)
, scored AS (
    SELECT seq, competition_id, user_id,
           (CAST(CASE status WHEN 'Passed' THEN 100 WHEN 'TLE' THEN 20 ELSE 0 END AS INTEGER)
            * CAST(CASE difficulty WHEN 'Easy' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END AS INTEGER))::DOUBLE
           * greatest(1.0e0, (1.0e0 + 10000.0e0 / runtime::DOUBLE) - 0.25e0 * time_taken::DOUBLE) AS points
    FROM competitions
)
SELECT competition_id, user_id,
       CAST(floor(list_reduce(list_prepend(0.0e0, list(points ORDER BY seq)), lambda a, x: a + x)) AS BIGINT) AS points
FROM scored GROUP BY competition_id, user_id
"""
)

LOG_TO_USER_REPORT = (
    _LINES
    + f"""
, solutions AS (
    SELECT tokens[2] AS user_id, CAST(tokens[5] AS BIGINT) AS upvotes FROM c
    WHERE tokens[1] = 'solution' AND len(tokens) >= 5 AND {_is_long('tokens[5]')}
)
, upvotes AS (SELECT user_id, sum(upvotes) AS upvotes FROM solutions GROUP BY user_id)
, best AS (SELECT * FROM upvotes WHERE upvotes = (SELECT max(upvotes) FROM upvotes))
, submissions AS (
    SELECT seq,
           CASE WHEN tokens[1] = 'problem' THEN tokens[2] ELSE tokens[3] END AS user_id,
           CASE WHEN tokens[1] = 'problem' THEN tokens[7] ELSE tokens[8] END AS status,
           CASE WHEN tokens[1] = 'problem' THEN tokens[5] ELSE tokens[6] END AS difficulty,
           CAST(CASE WHEN tokens[1] = 'problem' THEN tokens[9] ELSE tokens[10] END AS BIGINT) AS runtime
    FROM c
    WHERE (tokens[1] = 'problem' AND len(tokens) >= 9 AND {_is_long('tokens[9]')} AND TRY_CAST(tokens[9] AS BIGINT) <> 0)
       OR (tokens[1] = 'competition' AND len(tokens) >= 11 AND {_is_long('tokens[10]')} AND {_is_long('tokens[11]')}
           AND TRY_CAST(tokens[10] AS BIGINT) <> 0)
)
, deltas AS (
    SELECT seq, user_id,
           32.0e0 * ((CASE status WHEN 'Passed' THEN 1.0e0 WHEN 'TLE' THEN 0.2e0 ELSE -0.3e0 END)
                     * (CASE difficulty WHEN 'Easy' THEN 0.3e0 WHEN 'Medium' THEN 0.7e0 ELSE 1.0e0 END))
           + 10000.0e0 / runtime::DOUBLE AS delta
    FROM submissions
)
, ratings AS (
    SELECT user_id,
           CAST(floor(list_reduce(list_prepend(1200.0e0, list(delta ORDER BY seq)), lambda a, x: a + x)) AS BIGINT)
               AS rating
    FROM deltas GROUP BY user_id
)
SELECT coalesce(r.user_id, b.user_id) AS user_id, r.rating, b.user_id IS NOT NULL AS best_contributor
FROM ratings r FULL OUTER JOIN best b ON r.user_id = b.user_id
"""
)

# Submissions and passes per (language, category): the problem consumer's state.
PROBLEM_STATS_BY_LANGUAGE_AND_CATEGORY = (
    _CUT
    + _PROBLEMS
    + """
SELECT language, category, count(*) AS submissions, count_if(status = 'Passed') AS passed
FROM problems GROUP BY language, category
"""
)

# Winners once the topics have ended: languages, categories, contributors.
WINNERS_REPORT = (
    _CUT
    + _PROBLEMS
    + _USERS
    + """
SELECT 'most_used_language' AS report, language AS item FROM languages
WHERE submissions = (SELECT max(submissions) FROM languages)
UNION ALL
SELECT 'most_difficult_category', category FROM categories WHERE pass_rate = (SELECT min(pass_rate) FROM categories)
UNION ALL
SELECT 'best_contributor', user_id FROM best
"""
)

QUARANTINE_BAD_RECORDS = (
    _CUT
    + f"""
SELECT topic, "partition", "offset", value, reason FROM (
    SELECT *, CASE
        WHEN tokens IS NULL THEN 'undecodable'
        WHEN NOT coalesce((topic = 'judge-problems' AND tokens[1] = 'problem')
                          OR (topic = 'judge-competitions' AND tokens[1] = 'competition')
                          OR (topic = 'judge-users' AND tokens[1] IN ('problem', 'competition', 'solution')), false)
            THEN 'unexpected_kind'
        WHEN (tokens[1] = 'problem' AND len(tokens) < 9) OR (tokens[1] = 'competition' AND len(tokens) < 11)
             OR (tokens[1] = 'solution' AND len(tokens) < 5) THEN 'short_record'
        WHEN (tokens[1] = 'problem' AND NOT {_is_long('tokens[9]')})
             OR (tokens[1] = 'competition' AND NOT ({_is_long('tokens[10]')} AND {_is_long('tokens[11]')}))
             OR (tokens[1] = 'solution' AND NOT {_is_long('tokens[5]')}) THEN 'bad_number'
        WHEN (tokens[1] = 'problem' AND CAST(tokens[9] AS BIGINT) = 0)
             OR (tokens[1] = 'competition' AND CAST(tokens[10] AS BIGINT) = 0) THEN 'zero_runtime'
    END AS reason FROM c
) WHERE reason IS NOT NULL
"""
)

COMPETITION_SUMMARY = (
    _CUT
    + _COMPETITIONS
    + """
SELECT a.competition_id, a.participants, a.submissions, a.passed, t.top_points, t.winners
FROM (
    SELECT competition_id, count(DISTINCT user_id) AS participants, count(*) AS submissions,
           count_if(status = 'Passed') AS passed
    FROM competitions GROUP BY competition_id
) a JOIN (
    SELECT competition_id, max(points) AS top_points, count(*) AS winners FROM board b
    WHERE points = (SELECT max(points) FROM board x WHERE x.competition_id = b.competition_id)
    GROUP BY competition_id
) t USING (competition_id)
"""
)

USER_ACTIVITY = (
    _CUT
    + _USERS
    + """
, kinds AS (
    SELECT user_id, 'solution' AS kind FROM solutions
    UNION ALL SELECT user_id, kind FROM submissions
)
SELECT k.user_id, count_if(k.kind = 'problem') AS problems, count_if(k.kind = 'competition') AS competitions,
       count_if(k.kind = 'solution') AS solutions, any_value(u.upvotes) AS upvotes, any_value(r.rating) AS rating
FROM kinds k LEFT JOIN upvotes u USING (user_id) LEFT JOIN ratings r USING (user_id)
GROUP BY k.user_id
"""
)

COMPETITION_POINTS_REPORT = (
    _CUT
    + _COMPETITIONS
    + """
SELECT competition_id, map_from_entries(list(struct_pack(k := user_id, v := points) ORDER BY user_id)) AS points
FROM board GROUP BY competition_id
"""
)

# The entries of all three reports of a published log.
LOG_TO_JUDGE_REPORTS = f"""
SELECT report, NULL::VARCHAR AS competition_id, item, NULL::BIGINT AS value FROM ({LOG_TO_PROBLEM_STATS})
UNION ALL SELECT 'competition_points', competition_id, user_id, points FROM ({LOG_TO_COMPETITION_LEADERBOARD})
UNION ALL SELECT 'best_contributor', NULL, user_id, NULL FROM ({LOG_TO_USER_REPORT}) WHERE best_contributor
UNION ALL SELECT 'user_elo_rating', NULL, user_id, rating FROM ({LOG_TO_USER_REPORT}) WHERE rating IS NOT NULL
"""

# Valid log lines with their user, rating delta and upvotes.
_GAINS = f"""
, g AS (
    SELECT seq, tokens, CASE tokens[1] WHEN 'competition' THEN tokens[3] ELSE tokens[2] END AS user_id,
           CASE tokens[1] WHEN 'problem' THEN tokens[7] WHEN 'competition' THEN tokens[8] END AS status,
           CASE tokens[1] WHEN 'problem' THEN tokens[5] WHEN 'competition' THEN tokens[6] END AS difficulty,
           TRY_CAST(CASE tokens[1] WHEN 'problem' THEN tokens[9] WHEN 'competition' THEN tokens[10] END AS BIGINT) AS runtime,
           CASE tokens[1] WHEN 'solution' THEN TRY_CAST(tokens[5] AS BIGINT) END AS upvotes
    FROM c
    WHERE (tokens[1] = 'problem' AND len(tokens) >= 9 AND {_is_long('tokens[9]')} AND TRY_CAST(tokens[9] AS BIGINT) <> 0)
       OR (tokens[1] = 'competition' AND len(tokens) >= 11 AND {_is_long('tokens[10]')} AND {_is_long('tokens[11]')}
           AND TRY_CAST(tokens[10] AS BIGINT) <> 0)
       OR (tokens[1] = 'solution' AND len(tokens) >= 5 AND {_is_long('tokens[5]')})
), d AS (
    SELECT *, CASE WHEN tokens[1] <> 'solution' THEN
           32.0e0 * ((CASE status WHEN 'Passed' THEN 1.0e0 WHEN 'TLE' THEN 0.2e0 ELSE -0.3e0 END)
                     * (CASE difficulty WHEN 'Easy' THEN 0.3e0 WHEN 'Medium' THEN 0.7e0 ELSE 1.0e0 END))
           + 10000.0e0 / runtime::DOUBLE END AS delta
    FROM g
)
"""

# Sums of doubles in another order than the jobs add them: equal but for rounding.
RATING_HISTORY = (
    _LINES
    + _GAINS
    + """
SELECT seq, user_id, 1200.0e0 + sum(delta) OVER (PARTITION BY user_id ORDER BY seq) AS rating
FROM d WHERE delta IS NOT NULL
"""
)

RESENT_LINE_GAINS = (
    _LINES
    + _GAINS
    + """
SELECT user_id, count(*) AS resent_lines, coalesce(sum(delta), 0.0e0) AS rating_gain,
       CAST(coalesce(sum(upvotes), 0) AS BIGINT) AS upvote_gain
FROM (SELECT *, row_number() OVER (PARTITION BY tokens ORDER BY seq) AS copy FROM d) WHERE copy > 1 GROUP BY user_id
"""
)

DAILY_ACTIVITY = (
    _CUT
    + f"""
SELECT DATE '1970-01-01' + CAST(epoch_us("timestamp") // 86400000000 AS INTEGER) AS day,
       count(DISTINCT CASE tokens[1] WHEN 'competition' THEN tokens[3] ELSE tokens[2] END) AS active_users,
       count_if(tokens[1] <> 'solution') AS submissions,
       count_if((tokens[1] = 'problem' AND tokens[7] = 'Passed') OR (tokens[1] = 'competition' AND tokens[8] = 'Passed'))
           AS passed
FROM c
WHERE topic = 'judge-users' AND (
       (tokens[1] = 'problem' AND len(tokens) >= 9 AND {_is_long('tokens[9]')} AND TRY_CAST(tokens[9] AS BIGINT) <> 0)
    OR (tokens[1] = 'competition' AND len(tokens) >= 11 AND {_is_long('tokens[10]')} AND {_is_long('tokens[11]')}
        AND TRY_CAST(tokens[10] AS BIGINT) <> 0)
    OR (tokens[1] = 'solution' AND len(tokens) >= 5 AND {_is_long('tokens[5]')}))
GROUP BY 1
"""
)
