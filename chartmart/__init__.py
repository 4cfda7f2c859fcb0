"""chartmart: a Spark-native loader for a daily chart-and-plays star-schema mart.

Landed chart responses (raw JSON) and play events go in; a star schema of chart songs,
albums, artists, hours and play facts comes out. Every step is a DataFrame transform, so the
same code runs a single day, a whole-history replay or a stream of newly landed files.
"""

__version__ = "0.1.0"
