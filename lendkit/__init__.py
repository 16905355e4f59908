"""lendkit: loan-book analytics and default prediction on Apache Spark.

Readers for the loan book and the raw origination feed, report jobs,
scorecard evaluation, feature preparation and cost-weighted classifiers,
and streaming versions of the feed reports.  Every job is a function of a
SparkSession and the folder holding the tables, returning a DataFrame.
"""

__version__ = "0.1.0"
