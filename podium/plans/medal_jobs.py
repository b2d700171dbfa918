"""Medal jobs over a folder of tables (``athlete_entries``, ``medal_awards``,
``coach_roster`` as Parquet). Each takes ``(spark, tables_dir)`` plus the
rule parameters, whose defaults are the published scoring rules."""

from __future__ import annotations

from typing import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.strings import uppercase_strings as _uppercase
from podium.plans import medals as m
from podium.rules import COUNTRIES, EDITIONS, MEDAL_POINTS, REPORT_COUNTRY_ORDER, TOP_K
from podium.session import scratch_dir
from podium.sources import tables
from podium.sources.reports import read_report, write_report

Points = Mapping[int, tuple[int, int, int]]


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.athlete_entries(spark, tables_dir), tables.medal_awards(spark, tables_dir)


def uppercase_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athlete entries with every string column upper-cased, untrimmed."""
    return _uppercase(tables.athlete_entries(spark, tables_dir))


def athlete_medals(spark: SparkSession, tables_dir: str, editions: Sequence[int] = EDITIONS) -> DataFrame:
    """One row per athlete entry and medal it won."""
    return m.athlete_medals(*_inputs(spark, tables_dir), editions)


def scored_medal_pairs(
    spark: SparkSession, tables_dir: str, editions: Sequence[int] = EDITIONS, points: Points = MEDAL_POINTS
) -> DataFrame:
    """Athlete-medal pairs with points and medal flags."""
    return m.scored_medal_pairs(*_inputs(spark, tables_dir), editions, points)


def coach_medals(
    spark: SparkSession, tables_dir: str, editions: Sequence[int] = EDITIONS, points: Points = MEDAL_POINTS
) -> DataFrame:
    """Scored medals credited to the athletes' coaches of that edition and sport."""
    athletes, medals = _inputs(spark, tables_dir)
    joined = m.coach_medals(athletes, medals, tables.coach_roster(spark, tables_dir), editions, points)
    return joined.select("id", "name", "sport", "country", "year", "medal", "coach_id", "coach_name", "points")


def athlete_totals(
    spark: SparkSession, tables_dir: str, editions: Sequence[int] = EDITIONS, points: Points = MEDAL_POINTS
) -> DataFrame:
    """Points and medal counts per (id, name, sport)."""
    return m.athlete_totals(m.scored_medal_pairs(*_inputs(spark, tables_dir), editions, points))


def coach_totals(
    spark: SparkSession,
    tables_dir: str,
    editions: Sequence[int] = EDITIONS,
    points: Points = MEDAL_POINTS,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Points and medal counts per (athlete country, coach_id, coach_name)."""
    athletes, medals = _inputs(spark, tables_dir)
    scored = m.coach_medals(athletes, medals, tables.coach_roster(spark, tables_dir), editions, points, countries)
    return m.coach_totals(scored)


def best_athlete_per_sport(
    spark: SparkSession, tables_dir: str, editions: Sequence[int] = EDITIONS, points: Points = MEDAL_POINTS
) -> DataFrame:
    """The best athlete of each sport over the editions."""
    return m.best_athlete_per_sport(athlete_totals(spark, tables_dir, editions, points))


def athlete_ranks(
    spark: SparkSession, tables_dir: str, editions: Sequence[int] = EDITIONS, points: Points = MEDAL_POINTS
) -> DataFrame:
    """Every athlete's rank within their sport."""
    return m.athlete_ranks(athlete_totals(spark, tables_dir, editions, points))


def medal_standings(
    spark: SparkSession, tables_dir: str, editions: Sequence[int] = EDITIONS, points: Points = MEDAL_POINTS
) -> DataFrame:
    """All athletes' totals numbered in medal order."""
    return m.medal_standings(athlete_totals(spark, tables_dir, editions, points))


def top_coaches_by_country(
    spark: SparkSession,
    tables_dir: str,
    countries: Sequence[str] = COUNTRIES,
    k: int = TOP_K,
    editions: Sequence[int] = EDITIONS,
    points: Points = MEDAL_POINTS,
) -> DataFrame:
    """Top ``k`` coaches of each listed athlete country. The country filter is
    applied to the athlete entries before any join."""
    totals = coach_totals(spark, tables_dir, editions, points, countries)
    return m.top_coaches(totals, k, countries)


def top_coaches_all_countries(
    spark: SparkSession,
    tables_dir: str,
    k: int = TOP_K,
    editions: Sequence[int] = EDITIONS,
    points: Points = MEDAL_POINTS,
) -> DataFrame:
    """Top ``k`` coaches of every (non-null) athlete country."""
    return m.top_coaches(coach_totals(spark, tables_dir, editions, points), k, None)


def concat_rankings(
    spark: SparkSession,
    tables_dir: str,
    countries: Sequence[str] = COUNTRIES,
    k: int = TOP_K,
    country_order: Sequence[str] = REPORT_COUNTRY_ORDER,
    editions: Sequence[int] = EDITIONS,
    points: Points = MEDAL_POINTS,
) -> DataFrame:
    """The listed countries' coach rankings as one numbered list."""
    ranked = top_coaches_by_country(spark, tables_dir, countries, k, editions, points)
    return m.concat_rankings(ranked, country_order)


def country_medal_table(
    spark: SparkSession, tables_dir: str, editions: Sequence[int] = EDITIONS, points: Points = MEDAL_POINTS
) -> DataFrame:
    """Medal table of athlete countries over the editions."""
    return m.country_medal_table(m.scored_country_pairs(*_inputs(spark, tables_dir), editions, points))


def coach_medal_counts_by_edition(spark: SparkSession, tables_dir: str, editions: Sequence[int] = EDITIONS) -> DataFrame:
    """Medals won under each coach in each edition."""
    athletes, medals = _inputs(spark, tables_dir)
    return m.coach_medal_counts_by_edition(m.coach_medals(athletes, medals, tables.coach_roster(spark, tables_dir), editions))


def medal_award_outcomes(spark: SparkSession, tables_dir: str, editions: Sequence[int] = EDITIONS) -> DataFrame:
    """Whether the medal reports count each award and, if not, why."""
    athletes, medals = _inputs(spark, tables_dir)
    return m.medal_award_outcomes(athletes, medals, tables.coach_roster(spark, tables_dir), editions)


# The editions in which each athlete won a medal.
MEDALLED_EDITIONS = """
SELECT DISTINCT id, name, sport, year
FROM medal_pairs
WHERE gold + silver + bronze > 0
"""


def returning_medallists(medalled: DataFrame, least: int = 2) -> DataFrame:
    """Athletes with medals in at least ``least`` editions, from (id, name, sport, year) rows without repeats."""
    spans = medalled.groupBy("id", "name", "sport").agg(
        F.count("year").alias("editions"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    return spans.where(F.col("editions") >= least)


def sql_over_views(
    spark: SparkSession,
    tables_dir: str,
    question: str = MEDALLED_EDITIONS,
    then: Callable[[DataFrame], DataFrame] | None = returning_medallists,
    editions: Sequence[int] = EDITIONS,
) -> DataFrame:
    """Answer a SQL ``question`` over medal views, and go on with its result in ``then`` (None: return it as it is).

    The views are ``athletes`` and ``medals`` (upper-cased tables of the given
    editions) and ``medal_pairs`` (their scored pairs); they stay registered
    in the session. By default: which athletes won medals in more than one
    edition.
    """
    athletes, medals = _inputs(spark, tables_dir)
    m.normalized_athletes(athletes, editions).createOrReplaceTempView("athletes")
    m.normalized_medals(medals, editions).createOrReplaceTempView("medals")
    m.scored_country_pairs(athletes, medals, editions).createOrReplaceTempView("medal_pairs")
    answer = spark.sql(question)
    return then(answer) if then else answer


def name_list_report(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The medal report as one row of two ordered name lists, written to ``output``."""
    target = output or scratch_dir(spark, "medal-names")
    write_report(m.name_lists(medal_report(spark, tables_dir)), target)
    return read_report(spark, target)


def medal_report(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    editions: Sequence[int] = EDITIONS,
    points: Points = MEDAL_POINTS,
    countries: Sequence[str] = COUNTRIES,
    k: int = TOP_K,
    country_order: Sequence[str] | None = None,
) -> DataFrame:
    """The whole medal job: score, rank, and write the report table.

    Writes (section, position, name) rows to ``output`` (a new folder under
    the checkpoint folder when not given) and returns the written table.
    """
    order = country_order if country_order is not None else tuple(sorted(countries))
    best = best_athlete_per_sport(spark, tables_dir, editions, points)
    listed = concat_rankings(spark, tables_dir, countries, k, order, editions, points)
    report = m.medal_report(best, listed)
    target = output or scratch_dir(spark, "medal-report")
    write_report(report, target)
    return read_report(spark, target)
