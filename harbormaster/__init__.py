"""harbormaster: passenger-survival classification, scoring and drift monitoring on Spark.

The package turns a labelled passenger history into a cleaned, encoded and split
feature table, trains and evaluates MLlib classifiers, validates and scores
requests in batch or as a stream, and watches live arrivals for drift with the
Population Stability Index (PSI). Every operator is a function from DataFrames
to DataFrames built from Spark's own expressions and estimators.
"""

from harbormaster.spec import FeatureSpec, PASSENGERS

__all__ = ["FeatureSpec", "PASSENGERS"]
