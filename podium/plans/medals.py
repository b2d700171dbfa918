"""Medal analytics as DataFrame plans.

Inputs are the raw athlete entries (one row per athlete, event and edition),
medal awards and coach roster. All string columns are upper-cased without
trimming before anything is compared, so ``'usa'`` and ``'UsA'`` match while
``'usa '`` stays a separate value. Joins are inner equi-joins: nulls never
match, and repeated rows on either side multiply the pairs they form.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.scoring import medal_flag, medal_points
from podium.functions.strings import uppercase_strings
from podium.operators.ranking import number_rows, top_k_per_group
from podium.rules import EDITIONS, MEDAL_POINTS, MEDALS, REPORT_COUNTRY_ORDER, TOP_K

MEDAL_COUNTS = ("total_score", "gold", "silver", "bronze")


def medal_order(name: str = "name", key: str = "id") -> list[Column]:
    """Points, then gold, silver and bronze counts, all descending; then the
    name ascending (nulls first, code-point order) and the id as the last,
    unique tie-break."""
    return [
        F.col("total_score").desc(),
        F.col("gold").desc(),
        F.col("silver").desc(),
        F.col("bronze").desc(),
        F.col(name).asc_nulls_first(),
        F.col(key).asc_nulls_first(),
    ]


def tag_edition(df: DataFrame, edition: int) -> DataFrame:
    """Adds the constant ``edition`` column to one edition's entries."""
    return df.withColumn("edition", F.lit(int(edition)))


def union_editions(editions: Mapping[int, DataFrame]) -> DataFrame:
    """One table of athlete entries from per-edition tables, each tagged with
    its edition (by name, so column order may differ between editions)."""
    tagged = [tag_edition(df, edition) for edition, df in sorted(editions.items())]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def filter_editions(medals: DataFrame, editions: Sequence[int] = EDITIONS) -> DataFrame:
    """Medal awards of the given editions; the filter reaches the scan."""
    return medals.where(F.col("year").isin(list(editions)))


def normalized_athletes(athletes: DataFrame, editions: Sequence[int] = EDITIONS) -> DataFrame:
    """Upper-cased athlete entries of the given editions."""
    return uppercase_strings(athletes).where(F.col("edition").isin(list(editions)))


def normalized_medals(medals: DataFrame, editions: Sequence[int] = EDITIONS) -> DataFrame:
    """Upper-cased medal awards of the given editions; the year filter reaches the scan."""
    return filter_editions(uppercase_strings(medals), editions)


def pairs(
    athletes: DataFrame,
    medals: DataFrame,
    editions: Sequence[int] = EDITIONS,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Every (athlete entry, medal) pair equal in id, sport, event and edition.

    Columns: id, name, sport, country, coach_id (the athlete's), year, medal.
    ``countries`` keeps only athletes of those (upper-cased) countries.
    """
    a = normalized_athletes(athletes, editions).select(
        "id", "name", "sport", "country", "event", "coach_id", F.col("edition").alias("year")
    )
    if countries is not None:
        a = a.where(F.col("country").isin(list(countries)))
    m = normalized_medals(medals, editions).select("id", "sport", "event", "year", "medal")
    return a.join(m, on=["id", "sport", "event", "year"], how="inner").select(
        "id", "name", "sport", "country", "coach_id", "year", "medal"
    )


def with_points(df: DataFrame, table: Mapping[int, tuple[int, int, int]] = MEDAL_POINTS) -> DataFrame:
    """Adds ``points`` and the 0/1 ``gold``, ``silver``, ``bronze`` flags."""
    return df.select(
        "*",
        medal_points(F.col("year"), F.col("medal"), table).cast("int").alias("points"),
        *[medal_flag(F.col("medal"), word).cast("int").alias(word.lower()) for word in MEDALS],
    )


def scored_country_pairs(
    athletes: DataFrame,
    medals: DataFrame,
    editions: Sequence[int] = EDITIONS,
    table: Mapping[int, tuple[int, int, int]] = MEDAL_POINTS,
) -> DataFrame:
    """Athlete-medal pairs with the athlete's country, points and flags."""
    return with_points(pairs(athletes, medals, editions), table)


def athlete_medals(athletes: DataFrame, medals: DataFrame, editions: Sequence[int] = EDITIONS) -> DataFrame:
    """One row per athlete-medal pair: id, name, sport, year, medal."""
    return pairs(athletes, medals, editions).select("id", "name", "sport", "year", "medal")


def scored_medal_pairs(
    athletes: DataFrame,
    medals: DataFrame,
    editions: Sequence[int] = EDITIONS,
    table: Mapping[int, tuple[int, int, int]] = MEDAL_POINTS,
) -> DataFrame:
    """Athlete-medal pairs with edition points and medal flags."""
    return with_points(athlete_medals(athletes, medals, editions), table)


def coach_medals(
    athletes: DataFrame,
    medals: DataFrame,
    coaches: DataFrame,
    editions: Sequence[int] = EDITIONS,
    table: Mapping[int, tuple[int, int, int]] = MEDAL_POINTS,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Each scored pair credited to every roster row of the athlete's coach in
    that edition and sport. The coach's own country plays no part."""
    roster = uppercase_strings(coaches).select(
        F.col("id").alias("coach_id"), F.col("name").alias("coach_name"), "sport"
    )
    joined = pairs(athletes, medals, editions, countries).join(roster, on=["coach_id", "sport"], how="inner")
    return with_points(joined, table).select(
        "id", "name", "sport", "country", "year", "medal", "coach_id", "coach_name", "points",
        "gold", "silver", "bronze",
    )


def _medal_sums() -> list[Column]:
    return [
        F.sum("points").cast("long").alias("total_score"),
        F.sum("gold").cast("long").alias("gold"),
        F.sum("silver").cast("long").alias("silver"),
        F.sum("bronze").cast("long").alias("bronze"),
    ]


def athlete_totals(scored: DataFrame) -> DataFrame:
    """Points and medal counts per (id, name, sport), partially aggregated."""
    return scored.groupBy("id", "name", "sport").agg(*_medal_sums())


def coach_totals(scored_coaches: DataFrame) -> DataFrame:
    """Points and medal counts per (athlete country, coach_id, coach_name)."""
    return scored_coaches.groupBy("country", "coach_id", "coach_name").agg(*_medal_sums())


def coach_medal_counts_by_edition(scored_coaches: DataFrame) -> DataFrame:
    """Medal counts per (coach_id, coach_name, year); an edition without a match has no row."""
    counts = [F.sum(word.lower()).cast("long").alias(word.lower()) for word in MEDALS]
    return scored_coaches.groupBy("coach_id", "coach_name", "year").agg(*counts)


def medal_award_outcomes(
    athletes: DataFrame, medals: DataFrame, coaches: DataFrame, editions: Sequence[int] = EDITIONS
) -> DataFrame:
    """Every medal award with the reason why the reports lose it, or ``counted``.

    Entries and coaches are reduced to one row per key before the awards meet
    them, so repeated rows there neither multiply awards nor load one task.
    """
    awards = uppercase_strings(medals).select("id", "sport", "event", "year", "medal")
    roster = uppercase_strings(coaches).select(F.col("id").alias("coach_id"), "sport").distinct()
    upper = uppercase_strings(athletes).select("id", "sport", "event", F.col("edition").alias("year"), "coach_id").distinct()
    entries = (
        upper.join(roster.withColumn("_listed", F.lit(True)), on=["coach_id", "sport"], how="left")
        .groupBy("id", "sport", "event", "year")
        .agg(F.coalesce(F.max("_listed"), F.lit(False)).alias("_coached"))
    )
    known = upper.select("id", F.lit(True).alias("_known")).distinct()
    outcome = (
        F.when(~F.coalesce(F.col("year").isin(list(editions)), F.lit(False)), "other_edition")
        .when(F.col("_known").isNull(), "unknown_athlete")
        .when(F.col("_coached").isNull(), "no_entry")
        .when(~F.coalesce(F.col("medal").isin(list(MEDALS)), F.lit(False)), "no_medal")
        .when(~F.col("_coached"), "athlete_only")
        .otherwise("counted")
    )
    return (
        awards.join(entries, on=["id", "sport", "event", "year"], how="left")
        .join(known, on="id", how="left")
        .select("id", "sport", "event", "year", "medal", outcome.alias("outcome"))
    )


def best_athlete_per_sport(totals: DataFrame) -> DataFrame:
    """The single best athlete group of each sport in medal order."""
    return top_k_per_group(totals, ["sport"], medal_order(), 1).select(
        "sport", "id", "name", *MEDAL_COUNTS
    )


def athlete_ranks(totals: DataFrame) -> DataFrame:
    """Every athlete group numbered within its sport in medal order."""
    ranked = number_rows(totals, medal_order(), by=["sport"], name="rank")
    return ranked.select("sport", "id", "name", *MEDAL_COUNTS, F.col("rank").cast("int").alias("rank"))


def medal_standings(totals: DataFrame) -> DataFrame:
    """All athlete groups numbered 1.. in medal order (then by sport)."""
    order = medal_order() + [F.col("sport").asc_nulls_first()]
    numbered = number_rows(totals, order, name="position")
    return numbered.select(F.col("position").cast("long"), "id", "name", "sport", *MEDAL_COUNTS)


def top_coaches(totals: DataFrame, k: int = TOP_K, countries: Sequence[str] | None = None) -> DataFrame:
    """The first ``k`` coaches of each athlete country in medal order.

    ``countries=None`` ranks every non-null country.
    """
    scoped = totals.where(F.col("country").isNotNull()) if countries is None else totals.where(
        F.col("country").isin(list(countries))
    )
    ranked = top_k_per_group(scoped, ["country"], medal_order("coach_name", "coach_id"), k)
    return ranked.select(
        "country", F.col("rank").cast("int"), "coach_id", "coach_name", *MEDAL_COUNTS
    )


def concat_rankings(ranked: DataFrame, country_order: Sequence[str] = REPORT_COUNTRY_ORDER) -> DataFrame:
    """The per-country rankings as one list: countries in ``country_order``,
    others after them by name, then by rank, numbered without gaps.

    The input holds at most k rows per listed country, so the single
    ordered window runs over a handful of rows.
    """
    order = F.array(*[F.lit(c) for c in country_order])
    place = F.array_position(order, F.col("country"))
    w = Window.orderBy(place == 0, place, F.col("country"), F.col("rank"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("position"), "country", "rank", "coach_id", "coach_name"
    )


def country_medal_table(scored: DataFrame) -> DataFrame:
    """Medal table of athlete countries: points, medal counts and the number
    of distinct medalled athletes per (non-null) country, numbered 1.. in
    medal order with the country name as the last tie-break."""
    totals = (
        scored.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(*_medal_sums(), F.countDistinct(F.when(F.col("gold") + F.col("silver") + F.col("bronze") > 0, F.col("id"))).alias("athletes"))
    )
    order = [
        F.col("total_score").desc(),
        F.col("gold").desc(),
        F.col("silver").desc(),
        F.col("bronze").desc(),
        F.col("country").asc(),
    ]
    ranked = number_rows(totals, order, name="rank")
    return ranked.select(F.col("rank").cast("int"), "country", *MEDAL_COUNTS, "athletes")


def name_lists(report: DataFrame) -> DataFrame:
    """The report as one row of two ordered name lists (athletes, coaches).

    The report has one row per sport plus at most k per listed country, so
    gathering each section into one array stays small.
    """
    def ordered(section: str, name: str) -> Column:
        entries = F.collect_list(F.when(F.col("section") == section, F.struct("position", "name")))
        return F.transform(F.array_sort(entries), lambda e: e["name"]).alias(name)

    return report.agg(ordered("athletes", "best_athletes"), ordered("coaches", "top_coaches"))


def medal_report(best: DataFrame, listed_coaches: DataFrame) -> DataFrame:
    """The published report: best athletes' names by sport, then the coach list.

    ``best`` has one row per sport and ``listed_coaches`` at most k rows per
    listed country, so the per-section windows run over small inputs.
    """
    athletes = best.select(
        F.lit("athletes").alias("section"),
        F.row_number().over(Window.orderBy(F.col("sport").asc_nulls_first())).cast("int").alias("position"),
        F.col("name"),
    )
    coaches = listed_coaches.select(
        F.lit("coaches").alias("section"), F.col("position").cast("int"), F.col("coach_name").alias("name")
    )
    return athletes.unionByName(coaches)
