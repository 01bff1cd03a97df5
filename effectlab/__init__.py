"""effectlab: explain and predict a numeric outcome of event tables from their categorical
columns, as Spark DataFrame jobs.

The library loads and cleans versioned event data, profiles it, draws a repeatable stratified
holdout, fits additive group-effect models (optionally shrunk), tunes the shrinkage penalty and
compares models by RMSE. Every step is a DataFrame-to-DataFrame function; the conflict-event
analysis that ties them together lives in :mod:`effectlab.plans`.
"""

__version__ = "0.1.0"
