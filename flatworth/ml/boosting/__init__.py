"""Gradient boosting from per-partition histograms, in about one pass over the data per tree.

`GBTRegressor` has no leaf limit, no L2 regularization and no early-stopping patience, and it scans the data once for
every level of every tree of every candidate: about 24,000 passes for one hyperparameter search. In this package:

1. features are discretized into bin indices and stored once (`bins`);
2. in each pass, tasks sum the residuals per open leaf and bin, Spark merges the partial sums, and the resulting
   histograms determine the best split for each leaf (`passes`);
3. those splits grow several consecutive trees, across any number of candidates, by one level each (`trees`);
4. the finished trees become a `pyspark.ml` transformer that can be saved in a pipeline (`model`).

Every split is chosen using all training rows, and no task or collected result grows with the row count.
"""
