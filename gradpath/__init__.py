"""gradpath: student placement and salary modelling on Spark.

The library turns raw student exports, scoring requests and experiment
tracking tables into clean snapshots, engineered features, repeatable splits,
trained and tuned MLlib models, exact evaluation metrics, leaderboards,
scored requests (batch and streaming) and dataset profiles.  Every job is a
DataFrame plan that Catalyst can optimise; Python only orchestrates.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
