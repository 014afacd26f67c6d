"""treevote: committees of decision trees for binary classification on Spark.

The package turns labelled tables into train/test sets, deals rows to the
members of an ensemble (disjoint shards or Poisson bagging), grows one Gini
tree per member with distributed histogram aggregations, scores held-out rows
by majority vote or mean probability, measures accuracy and exact ROC AUC,
and runs hyperparameter searches that share training work.

Layout:

* ``sources``   -- readers and cleaners for the input tables and files
* ``functions`` -- Column-expression builders (hashing, routing, aggregation)
* ``operators`` -- DataFrame-in, DataFrame-out building blocks
* ``plans``     -- experiments, searches, baselines and report plans
* ``streaming`` -- Structured Streaming jobs over the detector feed
* ``jobs``      -- one function per named job, taking (spark, data_dir)
"""

from treevote.schema import FEATURES, NODE_SCHEMA, NODES_TYPE, TreeParams

__all__ = ["FEATURES", "NODE_SCHEMA", "NODES_TYPE", "TreeParams"]
