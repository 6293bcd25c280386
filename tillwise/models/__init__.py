"""Models trained on Spark: customer segmentation, Poisson regression and a regression forest.

Spark handles partitioning, shuffling and aggregation; NumPy does the computation within each task.
"""
