"""Descriptive analyses that take ratings and movies DataFrames and return a DataFrame.

They run on any set of ratings, such as the `dev` rows of a split. Analyses that average ratings
expect values within the rating scale. Wherever possible, ratings are aggregated per movie before
joining the catalogue, so that popular movies do not cause join skew.
"""
