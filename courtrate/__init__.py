"""courtrate: rate entities across periods with Spark DataFrames.

The built-in preset rates basketball player seasons: raw per-season CSV lines are
cleaned and typed, every rated category is standardised within its season, the
scores are combined into overall ratings, and careers are summarised by age and
experience.  Every operator is a DataFrame -> DataFrame transform made of
built-in Spark expressions, so Catalyst plans and distributes all of the work.
"""

__version__ = "0.1.0"
