"""Credit default modelling on Spark: from CSV extracts to trained, evaluated and explained classifiers."""

__version__ = "0.1.0"
