"""DuckDB SQL stating what the medal queries return, used to test them.

Each constant is a complete query over the tables ``athlete_entries``,
``medal_awards`` and ``coach_roster``. DuckDB sorts ascending NULLS LAST
by default, so every null-first ordering is spelled out.
"""

# Upper-cased inputs of the three editions, every athlete-medal pair, and
# each pair's points and medal flags.
_PAIRS = """
WITH a AS (
    SELECT upper(id) AS id, upper(name) AS name, upper(sport) AS sport, upper(country) AS country,
           upper(event) AS event, upper(coach_id) AS coach_id, edition AS year
    FROM athlete_entries WHERE edition IN (2012, 2016, 2020)
), m AS (
    SELECT upper(id) AS id, upper(sport) AS sport, upper(event) AS event, year, upper(medal) AS medal
    FROM medal_awards WHERE year IN (2012, 2016, 2020)
), p AS (
    SELECT a.id, a.name, a.sport, a.country, a.coach_id, m.year, m.medal,
           CAST(CASE
               WHEN m.year = 2012 AND m.medal = 'GOLD' THEN 20
               WHEN m.year = 2012 AND m.medal = 'SILVER' THEN 15
               WHEN m.year = 2012 AND m.medal = 'BRONZE' THEN 10
               WHEN m.year = 2016 AND m.medal = 'GOLD' THEN 12
               WHEN m.year = 2016 AND m.medal = 'SILVER' THEN 8
               WHEN m.year = 2016 AND m.medal = 'BRONZE' THEN 6
               WHEN m.year = 2020 AND m.medal = 'GOLD' THEN 15
               WHEN m.year = 2020 AND m.medal = 'SILVER' THEN 12
               WHEN m.year = 2020 AND m.medal = 'BRONZE' THEN 7
               ELSE 0 END AS INTEGER) AS points,
           CAST(CASE WHEN m.medal = 'GOLD' THEN 1 ELSE 0 END AS INTEGER) AS gold,
           CAST(CASE WHEN m.medal = 'SILVER' THEN 1 ELSE 0 END AS INTEGER) AS silver,
           CAST(CASE WHEN m.medal = 'BRONZE' THEN 1 ELSE 0 END AS INTEGER) AS bronze
    FROM a JOIN m ON a.id = m.id AND a.sport = m.sport AND a.event = m.event AND a.year = m.year
), totals AS (
    SELECT id, name, sport, CAST(sum(points) AS BIGINT) AS total_score, CAST(sum(gold) AS BIGINT) AS gold,
           CAST(sum(silver) AS BIGINT) AS silver, CAST(sum(bronze) AS BIGINT) AS bronze
    FROM p GROUP BY id, name, sport
), cp AS (
    SELECT p.*, c.id AS coach_ref, c.name AS coach_name
    FROM p JOIN (SELECT upper(id) AS id, upper(name) AS name, upper(sport) AS sport FROM coach_roster) c
      ON c.id = p.coach_id AND c.sport = p.sport
), coach_sums AS (
    SELECT country, coach_ref AS coach_id, coach_name, CAST(sum(points) AS BIGINT) AS total_score,
           CAST(sum(gold) AS BIGINT) AS gold, CAST(sum(silver) AS BIGINT) AS silver,
           CAST(sum(bronze) AS BIGINT) AS bronze
    FROM cp GROUP BY country, coach_ref, coach_name
)
"""

_MEDAL_ORDER = "total_score DESC, gold DESC, silver DESC, bronze DESC, name ASC NULLS FIRST, id ASC NULLS FIRST"
_COACH_ORDER = (
    "total_score DESC, gold DESC, silver DESC, bronze DESC, coach_name ASC NULLS FIRST, coach_id ASC NULLS FIRST"
)

ATHLETE_MEDALS = _PAIRS + "SELECT id, name, sport, year, medal FROM p"

SCORED_MEDAL_PAIRS = _PAIRS + "SELECT id, name, sport, year, medal, points, gold, silver, bronze FROM p"

COACH_MEDALS = (
    _PAIRS
    + "SELECT id, name, sport, country, year, medal, coach_ref AS coach_id, coach_name, points FROM cp"
)

ATHLETE_TOTALS = _PAIRS + "SELECT * FROM totals"

COACH_TOTALS = _PAIRS + "SELECT * FROM coach_sums"

BEST_ATHLETE_PER_SPORT = (
    _PAIRS
    + f"""
SELECT sport, id, name, total_score, gold, silver, bronze FROM (
    SELECT *, row_number() OVER (PARTITION BY sport ORDER BY {_MEDAL_ORDER}) AS rn FROM totals
) WHERE rn = 1
"""
)

ATHLETE_RANKS = (
    _PAIRS
    + f"""
SELECT sport, id, name, total_score, gold, silver, bronze,
       CAST(row_number() OVER (PARTITION BY sport ORDER BY {_MEDAL_ORDER}) AS INTEGER) AS rank
FROM totals
"""
)

MEDAL_STANDINGS = (
    _PAIRS
    + f"""
SELECT CAST(row_number() OVER (ORDER BY {_MEDAL_ORDER}, sport ASC NULLS FIRST) AS BIGINT) AS position,
       id, name, sport, total_score, gold, silver, bronze
FROM totals
"""
)

_RANKED_COACHES = f"""
, ranked AS (
    SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY {_COACH_ORDER}) AS INTEGER) AS rank,
           coach_id, coach_name, total_score, gold, silver, bronze
    FROM coach_sums WHERE country IS NOT NULL
)
"""

TOP_COACHES_ALL_COUNTRIES = _PAIRS + _RANKED_COACHES + "SELECT * FROM ranked WHERE rank <= 5"

TOP_COACHES_BY_COUNTRY = (
    _PAIRS + _RANKED_COACHES + "SELECT * FROM ranked WHERE rank <= 5 AND country IN ('USA', 'CHINA', 'INDIA')"
)

CONCAT_RANKINGS = (
    _PAIRS
    + _RANKED_COACHES
    + """
SELECT CAST(row_number() OVER (ORDER BY list_position(['CHINA', 'INDIA', 'USA'], country), rank) AS INTEGER)
           AS position, country, rank, coach_id, coach_name
FROM ranked WHERE rank <= 5 AND country IN ('USA', 'CHINA', 'INDIA')
"""
)

MEDAL_REPORT = (
    _PAIRS
    + _RANKED_COACHES
    + f"""
, best AS (
    SELECT sport, name FROM (
        SELECT *, row_number() OVER (PARTITION BY sport ORDER BY {_MEDAL_ORDER}) AS rn FROM totals
    ) WHERE rn = 1
)
SELECT 'athletes' AS section, CAST(row_number() OVER (ORDER BY sport ASC NULLS FIRST) AS INTEGER) AS position, name
FROM best
UNION ALL
SELECT 'coaches' AS section,
       CAST(row_number() OVER (ORDER BY list_position(['CHINA', 'INDIA', 'USA'], country), rank) AS INTEGER),
       coach_name
FROM ranked WHERE rank <= 5 AND country IN ('USA', 'CHINA', 'INDIA')
"""
)

UPPERCASE_STRINGS = """
SELECT upper(id) AS id, upper(name) AS name, dob, height_m, weight_kg, upper(sport) AS sport,
       upper(country) AS country, num_followers, num_articles, personal_best, upper(event) AS event,
       upper(coach_id) AS coach_id, edition
FROM athlete_entries
"""

COUNTRY_MEDAL_TABLE = (
    _PAIRS
    + """
SELECT CAST(row_number() OVER (ORDER BY total_score DESC, gold DESC, silver DESC, bronze DESC, country) AS INTEGER)
           AS rank, country, total_score, gold, silver, bronze, athletes
FROM (
    SELECT country, CAST(sum(points) AS BIGINT) AS total_score, CAST(sum(gold) AS BIGINT) AS gold,
           CAST(sum(silver) AS BIGINT) AS silver, CAST(sum(bronze) AS BIGINT) AS bronze,
           count(DISTINCT CASE WHEN gold + silver + bronze > 0 THEN id END) AS athletes
    FROM p WHERE country IS NOT NULL GROUP BY country
)
"""
)

COACH_MEDAL_COUNTS_BY_EDITION = (
    _PAIRS
    + """
SELECT coach_ref AS coach_id, coach_name, year, CAST(sum(gold) AS BIGINT) AS gold,
       CAST(sum(silver) AS BIGINT) AS silver, CAST(sum(bronze) AS BIGINT) AS bronze
FROM cp GROUP BY coach_ref, coach_name, year
"""
)

# Athletes with medals in more than one edition.
RETURNING_MEDALLISTS = (
    _PAIRS
    + """
SELECT id, name, sport, count(DISTINCT year) AS editions, min(year) AS first_year, max(year) AS last_year
FROM p WHERE medal IN ('GOLD', 'SILVER', 'BRONZE') GROUP BY id, name, sport HAVING count(DISTINCT year) > 1
"""
)

NAME_LIST_REPORT = f"""
SELECT coalesce(list(name ORDER BY position) FILTER (section = 'athletes'), []) AS best_athletes,
       coalesce(list(name ORDER BY position) FILTER (section = 'coaches'), []) AS top_coaches
FROM ({MEDAL_REPORT})
"""

MEDAL_AWARD_OUTCOMES = """
WITH a AS (
    SELECT upper(id) AS id, upper(sport) AS sport, upper(event) AS event, edition AS year, upper(coach_id) AS coach_id
    FROM athlete_entries
), w AS (
    SELECT upper(id) AS id, upper(sport) AS sport, upper(event) AS event, year, upper(medal) AS medal FROM medal_awards
), c AS (SELECT upper(id) AS id, upper(sport) AS sport FROM coach_roster)
SELECT id, sport, event, year, medal,
    CASE
        WHEN year NOT IN (2012, 2016, 2020) THEN 'other_edition'
        WHEN NOT EXISTS (SELECT 1 FROM a WHERE a.id = w.id) THEN 'unknown_athlete'
        WHEN NOT EXISTS (
            SELECT 1 FROM a WHERE a.id = w.id AND a.sport = w.sport AND a.event = w.event AND a.year = w.year
        ) THEN 'no_entry'
        WHEN coalesce(medal NOT IN ('GOLD', 'SILVER', 'BRONZE'), true) THEN 'no_medal'
        WHEN NOT EXISTS (
            SELECT 1 FROM a JOIN c ON c.id = a.coach_id AND c.sport = a.sport
            WHERE a.id = w.id AND a.sport = w.sport AND a.event = w.event AND a.year = w.year
        ) THEN 'athlete_only'
        ELSE 'counted'
    END AS outcome
FROM w
"""
