"""cinetally: viewing and rating analytics for a movie service, on Spark.

From two keyed JSON event logs (views and likes), the library builds per-movie view
totals, category totals, time-bounded view/rating pairs with mean scores, per-second
panes and hopping windows, movie cards and top-ten leaderboards. Every operator is a
DataFrame-to-DataFrame function; the same expressions drive batch jobs over stored
logs and Structured Streaming jobs over live ones.
"""

__version__ = "0.1.0"
