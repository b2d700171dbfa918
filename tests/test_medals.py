"""Medal plans on hand-built entries, awards and rosters (names are made up)."""

from __future__ import annotations

from podium.plans import medals as m
from tests.builders import athletes, coaches, medals


def _scored(spark, a, md):
    return m.scored_medal_pairs(athletes(spark, a), medals(spark, md))


def test_upper_case_without_trim_and_inner_pairs(spark):
    a = [
        ("a1", "ann", "swim", "usa", "100m", "c1", 2012),
        ("a1", "ann", "swim", "usa", "100m", "c1", 2012),  # repeated row doubles
        ("a2", "bo", "Swim", "UsA", "100M", "c1", 2016),
        ("a3", "cy", "swim", "usa ", "100m", "c2", 2020),
        ("a4", "di", "swim", "usa", "200m", "c1", 2020),
    ]
    md = [
        ("A1", "SWIM", "100m", 2012, "gold"),
        ("a2", "swim", "100m", 2016, "Silver"),
        ("a3", "swim", "100m", 2020, "dnf"),  # not a medal: 0 points, still a pair
        ("a4", "swim", "200m", 2008, "gold"),  # other edition: dropped
        ("zz", "swim", "100m", 2012, "gold"),  # no entry: dropped
        ("a4", "swim", "200m", 2020, "gold "),  # trailing space: 0 points, no flag
    ]
    totals = {r.id: tuple(r)[3:] for r in m.athlete_totals(_scored(spark, a, md)).collect()}
    assert totals == {"A1": (40, 2, 0, 0), "A2": (8, 0, 1, 0), "A3": (0, 0, 0, 0), "A4": (0, 0, 0, 0)}


def test_best_athlete_tie_breaks(spark):
    a = [
        ("x1", "zed", "row", "usa", "e", "c", 2012),
        ("x2", "amy", "row", "usa", "e", "c", 2012),
        ("x3", "amy", "row", "usa", "e", "c", 2012),
        ("x4", None, "row", "usa", "f", "c", 2016),
        ("y1", "ola", "judo", "usa", "e", "c", 2016),
    ]
    md = [
        ("x1", "row", "e", 2012, "gold"),
        ("x2", "row", "e", 2012, "gold"),
        ("x3", "row", "e", 2012, "gold"),
        ("x4", "row", "f", 2016, "gold"),
        ("x4", "row", "f", 2016, "gold"),
        ("x4", "row", "f", 2016, "silver"),
        ("y1", "judo", "e", 2016, "bronze"),
    ]
    best = m.best_athlete_per_sport(m.athlete_totals(_scored(spark, a, md)))
    # x4 has 12 + 12 + 8 = 32 > 20; among 20s, name then id decide
    assert sorted((r.sport, r.id) for r in best.collect()) == [("JUDO", "Y1"), ("ROW", "X4")]
    ranks = m.athlete_ranks(m.athlete_totals(_scored(spark, a, md)))
    assert [r.id for r in ranks.where("sport = 'ROW'").orderBy("rank").collect()] == ["X4", "X2", "X3", "X1"]
    standings = m.medal_standings(m.athlete_totals(_scored(spark, a, md)))
    assert [r.id for r in standings.orderBy("position").collect()] == ["X4", "X2", "X3", "X1", "Y1"]


def test_coach_ranking_uses_athlete_country_and_sport(spark):
    a = [
        ("a1", "p", "swim", "india", "e", "c1", 2012),
        ("a2", "q", "swim", "India", "e", "c2", 2012),
        ("a3", "r", "judo", "india", "e", "c3", 2012),
        ("a4", "s", "swim", "china", "e", "c1", 2016),
    ]
    md = [
        ("a1", "swim", "e", 2012, "gold"),
        ("a2", "swim", "e", 2012, "silver"),
        ("a3", "judo", "e", 2012, "gold"),
        ("a4", "swim", "e", 2016, "bronze"),
    ]
    roster = [
        ("c1", "Coach One", "swim", "russia"),  # foreign coach: still counted
        ("c2", "Coach Two", "swim", "india"),
        ("c2", "Coach Two", "swim", "india"),  # repeated roster row doubles
        ("c3", "Coach Three", "swim", "india"),  # other sport than the athlete: dropped
    ]
    scored = m.coach_medals(athletes(spark, a), medals(spark, md), coaches(spark, roster))
    top = m.top_coaches(m.coach_totals(scored), k=5, countries=["USA", "CHINA", "INDIA"])
    got = sorted((r.country, r.rank, r.coach_id, r.total_score) for r in top.collect())
    assert got == [("CHINA", 1, "C1", 6), ("INDIA", 1, "C2", 30), ("INDIA", 2, "C1", 20)]
    listed = m.concat_rankings(top)
    assert [(r.position, r.country, r.coach_id) for r in listed.orderBy("position").collect()] == [
        (1, "CHINA", "C1"),
        (2, "INDIA", "C2"),
        (3, "INDIA", "C1"),
    ]


def test_top_k_cuts_ties(spark):
    a = [(f"a{i}", f"n{i}", "swim", "usa", "e", f"c{i}", 2012) for i in range(7)]
    md = [(f"a{i}", "swim", "e", 2012, "gold") for i in range(7)]
    roster = [(f"c{i}", f"coach{i}", "swim", "x") for i in range(7)]
    scored = m.coach_medals(athletes(spark, a), medals(spark, md), coaches(spark, roster))
    top = m.top_coaches(m.coach_totals(scored), k=5, countries=["USA"])
    assert sorted(r.coach_name for r in top.collect()) == [f"COACH{i}" for i in range(5)]


def test_report_name_lists_and_views(spark, smallest):
    from podium.plans import medal_jobs
    from podium.sources.tables import register_views

    report = medal_jobs.medal_report(spark, smallest)
    lists = m.name_lists(report).collect()[0]
    rows = sorted((r.section, r.position, r.name) for r in report.collect())
    assert lists.best_athletes == [n for s, _, n in rows if s == "athletes"]
    assert lists.top_coaches == [n for s, _, n in rows if s == "coaches"]
    register_views(spark, smallest, ("medal_awards",))
    years = {r.year for r in spark.sql("SELECT DISTINCT year FROM medal_awards WHERE year IN (2012, 2016)").collect()}
    assert years <= {2012, 2016}


def test_editions_union_by_name(spark):
    left = spark.createDataFrame([("a", 1)], "id string, n int")
    right = spark.createDataFrame([(2, "b")], "n int, id string")
    both = m.union_editions({2016: right, 2012: left})
    assert sorted(map(tuple, both.collect())) == [("a", 1, 2012), ("b", 2, 2016)]
