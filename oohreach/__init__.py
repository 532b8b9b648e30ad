"""oohreach: out-of-home audience measurement on Spark.

Cleans GPS mobility pings, joins them to nearby billboard sites, and derives
impressions, reach, frequency, rankings, dayparts and coverage gaps, all as
DataFrame transformations that Catalyst plans and executors run.
"""

__version__ = "0.1.0"
