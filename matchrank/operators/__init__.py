"""DataFrame transformations: team statistics, ratings, rankings, features, models and predictions.

Many take a ``scope``: non-null grouping columns, such as league or season. Each group is processed independently.
"""
