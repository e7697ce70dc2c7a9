"""Sector trends from a news event feed, built on Spark DataFrames."""

__version__ = "0.1.0"
