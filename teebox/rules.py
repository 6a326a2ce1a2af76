"""Pool rules that the scoring jobs take as parameters."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Constants of a pick-six pool.

    picks: slots per entry; best: how many of the lowest pick scores count;
    tier_size: players in the top menu; cut_margin: strokes added to the last
    survivor's score to give the penalty; leader_bonus: strokes taken off a sole
    leader; bonus_mode: 'position_and_score' (the feed site) or 'position' (the
    page site); refresh_gap_seconds: minimum gap between kept feed refreshes;
    buy_in: entry fee per entry.
    """

    picks: int = 6
    best: int = 5
    tier_size: int = 20
    cut_margin: int = 2
    leader_bonus: int = 3
    bonus_mode: str = "position_and_score"
    refresh_gap_seconds: int = 60
    buy_in: int = 25


FEED_RULES = Rules()
PAGE_RULES = Rules(bonus_mode="position")
