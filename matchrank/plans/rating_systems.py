"""Alternative team rating systems, all computed from clean games."""

from pyspark.sql import DataFrame, SparkSession

from matchrank.operators import bayes, elo, network, team_strengths
from matchrank.plans.inputs import load_clean_games, materialize_clean_games


def elo_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute final and peak Elo ratings over the full history, updating once per calendar month."""
    return elo.monthly_elo(materialize_clean_games(spark, tables_dir))


def bayesian_shrinkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute empirical Bayes ratings and their uncertainty, estimating the shrinkage from the data."""
    return bayes.empirical_bayes(load_clean_games(spark, tables_dir))


def dynamic_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate time-varying ratings per team and month, with uncertainty that grows while a team is inactive."""
    return bayes.dynamic_ratings(materialize_clean_games(spark, tables_dir))


def least_squares_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit fully schedule-adjusted ratings in one regression, with a coefficient per team and a home advantage term."""
    return team_strengths.least_squares_ratings(load_clean_games(spark, tables_dir))


def paired_comparison_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit ratings from wins and losses only, so that blowouts and mistyped scores cannot dominate."""
    return team_strengths.paired_comparison_ratings(load_clean_games(spark, tables_dir))


def win_graph_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute PageRank ratings on the win graph, whose edges point from loser to winner."""
    return network.win_graph_ratings(load_clean_games(spark, tables_dir))
