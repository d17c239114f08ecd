"""lotlens: Spark-native analytics over used-vehicle listings.

The package cleans raw listing exports, builds graded datasets for scaling
studies, and computes two reports:

* the model report: per make and model, the number of listings, the price
  range, the mean price and the model years present;
* the band report: per city and model year, for a low, medium and high price
  band, the number of listings, the mean days on market and the three most
  frequent description words.

Every step is a function from DataFrames (or Columns) to DataFrames (or
Columns) built from Spark's own expressions, so Catalyst plans the work and
it runs unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
