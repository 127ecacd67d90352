"""Regression on `pyspark.ml`: preprocessing, estimators, cross-validation, hyperparameter search and explainability."""
