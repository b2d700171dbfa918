"""Scoring rules, record layouts and topic routes.

Every constant the jobs score or route by lives here so that a caller can
pass a different rule set without touching the plans.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping

# Medal editions that count towards totals.
EDITIONS: tuple[int, ...] = (2012, 2016, 2020)

# Points for (gold, silver, bronze) per edition.
MEDAL_POINTS: Mapping[int, tuple[int, int, int]] = MappingProxyType(
    {
        2012: (20, 15, 10),
        2016: (12, 8, 6),
        2020: (15, 12, 7),
    }
)

# Medal words after upper-casing, in (gold, silver, bronze) order.
MEDALS: tuple[str, str, str] = ("GOLD", "SILVER", "BRONZE")

# Countries of the default coach report, and the order the report lists them.
COUNTRIES: tuple[str, ...] = ("USA", "CHINA", "INDIA")
REPORT_COUNTRY_ORDER: tuple[str, ...] = ("CHINA", "INDIA", "USA")
TOP_K = 5

# Topic names of the judge.
PROBLEMS_TOPIC = "judge-problems"
COMPETITIONS_TOPIC = "judge-competitions"
USERS_TOPIC = "judge-users"
TOPICS: tuple[str, str, str] = (PROBLEMS_TOPIC, COMPETITIONS_TOPIC, USERS_TOPIC)

# Record kinds (token 0 of a log line) and the end-of-stream marker.
PROBLEM = "problem"
COMPETITION = "competition"
SOLUTION = "solution"
END_MARKER = "EOF"

# Minimum token counts per kind.
MIN_TOKENS: Mapping[str, int] = MappingProxyType({PROBLEM: 9, COMPETITION: 11, SOLUTION: 5})

# Token positions per kind.
PROBLEM_FIELDS: tuple[str, ...] = (
    "user_id", "problem_id", "category", "difficulty", "submission_id",
    "status", "language", "runtime",
)
COMPETITION_FIELDS: tuple[str, ...] = (
    "competition_id", "user_id", "problem_id", "category", "difficulty",
    "submission_id", "status", "language", "runtime", "time_taken",
)
SOLUTION_FIELDS: tuple[str, ...] = ("user_id", "problem_id", "submission_id", "upvotes")

# Characters that Python's str.strip() removes: the Unicode white space set
# plus the ASCII file, group, record and unit separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


@dataclass(frozen=True)
class Routes:
    """Which topics each record kind is published to.

    Kinds not listed go to every topic, end markers included.
    """

    problems: str = PROBLEMS_TOPIC
    competitions: str = COMPETITIONS_TOPIC
    users: str = USERS_TOPIC

    def by_kind(self) -> dict[str, tuple[str, ...]]:
        return {
            PROBLEM: (self.problems, self.users),
            COMPETITION: (self.competitions, self.users),
            SOLUTION: (self.users,),
        }

    def all(self) -> tuple[str, str, str]:
        return (self.problems, self.competitions, self.users)


@dataclass(frozen=True)
class CompetitionWeights:
    """points = (status weight * difficulty weight) * speed bonus."""

    status: Mapping[str, int] = field(
        default_factory=lambda: MappingProxyType({"Passed": 100, "TLE": 20})
    )
    status_default: int = 0
    difficulty: Mapping[str, int] = field(
        default_factory=lambda: MappingProxyType({"Easy": 1, "Medium": 2})
    )
    difficulty_default: int = 3
    # bonus = max(floor_bonus, (1 + runtime_scale / runtime) - time_weight * time_taken)
    floor_bonus: float = 1.0
    runtime_scale: float = 10000.0
    time_weight: float = 0.25


@dataclass(frozen=True)
class RatingRule:
    """delta = k * (status score * difficulty score) + runtime_scale / runtime."""

    k: float = 32.0
    initial: float = 1200.0
    status: Mapping[str, float] = field(
        default_factory=lambda: MappingProxyType({"Passed": 1.0, "TLE": 0.2})
    )
    status_default: float = -0.3
    difficulty: Mapping[str, float] = field(
        default_factory=lambda: MappingProxyType({"Easy": 0.3, "Medium": 0.7})
    )
    difficulty_default: float = 1.0
    runtime_scale: float = 10000.0
