"""Random forests with very large leaf counts, trained in a few passes over the data and a single shuffle.

`RandomForestRegressor` shuffles a histogram for every node from every partition, and keeps all nodes in the
application's heap. This implementation works as follows:

1. Only the top levels are grown from such histograms, until each leaf's rows fit in a single task (`fitting`).
2. Leaves of different trees that share most of their rows form a region, and the rows are shuffled by region.
3. Each region's task grows its leaves to full depth (`subtrees`).
4. The subtrees either score validation rows in the same task or become a `pyspark.ml` transformer (`model`).

Every split considers all features and all rows of the tree's sample that reach the node.
"""
