"""A synthetic league of clean games with pure-Python reference ratings, independent of the library and its SQL."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean
from typing import NamedTuple


class Game(NamedTuple):
    id: int
    day: date
    home: int
    away: int
    margin: int

    @property
    def month(self):
        return self.day.replace(day=1)


def _games():
    rng, games = random.Random(5), []
    for game_id in range(260):
        season_start = rng.choice(
            [date(2021, 4, 20), date(2023, 4, 20), date(2024, 4, 20)]
        )
        home, away = rng.sample(
            range(season_start.year - 2021, season_start.year - 2010), 2
        )
        day = season_start + timedelta(rng.randrange(30))
        games.append(
            Game(game_id, day, home, away, round(rng.gauss(2 + home - away, 6)))
        )
    return games


GAMES = _games()
TRAIN = [g for g in GAMES if g.day.year < 2024]
TEST = [g for g in GAMES if g.day.year == 2024]
MONTHS = sorted({g.month for g in GAMES})
# Pairs of team IDs; team 99 has no games.
MATCHUPS = [(n % 14, (5 * n + 3) % 13) for n in range(14)] + [(99, 2), (2, 99)]


def conference(team):
    return ("East", "West", None)[team % 3]


def results(games):
    """Group games by team as ``(game, opponent, margin)`` tuples, with the margin from that team's perspective."""
    by_team = defaultdict(list)
    for game in games:
        by_team[game.home].append((game, game.away, game.margin))
        by_team[game.away].append((game, game.home, -game.margin))
    return dict(by_team)


def ratings(games, alpha=5, weight=0.3, passes=0):
    by_team = results(games)
    adjusted = shrunk = {
        team: sum(margin for *_, margin in rows) / (len(rows) + alpha)
        for team, rows in by_team.items()
    }
    for _ in range(passes):
        adjusted = {
            team: shrunk[team]
            + weight * fmean(adjusted[opponent] for _, opponent, _ in by_team[team])
            for team in by_team
        }
    return adjusted


def pregame_ratings(game):
    """Return the home and away ratings, using only games played before the date of ``game``."""
    team_ratings = ratings(
        [prior_game for prior_game in GAMES if prior_game.day < game.day]
    )
    return team_ratings.get(game.home, 0), team_ratings.get(game.away, 0)


def fit_ridge(games, team_ratings):
    """Fit a ridge regression of margin on rating difference and return ``(slope, intercept)``."""
    points = [
        (team_ratings[game.home] - team_ratings[game.away], game.margin)
        for game in games
    ]
    mean_x, mean_y = map(fmean, zip(*points, strict=True))
    slope = sum((x - mean_x) * y for x, y in points) / (
        sum((x - mean_x) ** 2 for x, _ in points) + 1
    )
    return slope, mean_y - slope * mean_x


def build_predictor(model_type, games, team_ratings):
    """Return a function that predicts the margin of ``team1`` over ``team2``."""
    if model_type == "baseline":
        return lambda team1, team2: team_ratings.get(team1, 0) - team_ratings.get(
            team2, 0
        )
    slope, intercept = fit_ridge(games, team_ratings)
    return lambda team1, team2: intercept + slope * (
        team_ratings[team1] - team_ratings[team2]
        if {team1, team2} <= set(team_ratings)
        else 0
    )


def evaluate_predictor(predict, games):
    """Return the game count, MAE, RMSE and winner accuracy. Accuracy excludes draws."""
    pairs = [(predict(game.home, game.away), game.margin) for game in games]
    errors = [abs(margin - predicted) for predicted, margin in pairs]
    is_correct = [
        (round(predicted, 9) >= 0) == (margin > 0)
        for predicted, margin in pairs
        if margin
    ]
    return (
        len(games),
        fmean(errors),
        math.sqrt(fmean(error**2 for error in errors)),
        fmean(is_correct),
    )


def rank_teams(team_ratings):
    return {
        team: rank
        for rank, team in enumerate(
            sorted(team_ratings, key=lambda t: (-round(team_ratings[t], 9), t)), 1
        )
    }


def elo_history(games):
    """Return the initial Elo ratings of all teams, followed by a snapshot after each month."""
    history = [dict.fromkeys(results(games), 1500)]
    for month in MONTHS:
        previous, updated = history[-1], dict(history[-1])
        for team, rows in results(
            [game for game in games if game.month == month]
        ).items():
            expected = sum(
                1 / (1 + 10 ** ((previous[opponent] - previous[team]) / 400))
                for _, opponent, _ in rows
            )
            updated[team] += min(20, 700 / len(rows)) * (
                sum((m > 0) + (m == 0) / 2 for *_, m in rows) - expected
            )
        history.append(updated)
    return history


def bayesian_ratings(games):
    """Return each team's game count, mean margin, estimated shrinkage, rating and posterior standard deviation."""
    team_margins = {
        team: [margin for *_, margin in rows] for team, rows in results(games).items()
    }
    sum_of_squares = sum(
        (margin - fmean(margins)) ** 2
        for margins in team_margins.values()
        for margin in margins
    )
    noise_var = sum_of_squares / sum(
        len(margins) - 1 for margins in team_margins.values()
    )
    alpha = noise_var / fmean(
        fmean(margins) ** 2 - noise_var / len(margins)
        for margins in team_margins.values()
    )
    return {
        team: (
            len(margins),
            fmean(margins),
            alpha,
            sum(margins) / (len(margins) + alpha),
            math.sqrt(noise_var / (len(margins) + alpha)),
        )
        for team, margins in team_margins.items()
    }
