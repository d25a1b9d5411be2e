"""NumPy kernels that run inside Spark tasks, on one batch of series or one block of nodes.

This package contains only the recurrences and matrix eliminations that SQL cannot express. Routing,
scoring, ensembling and prediction intervals are DataFrame operations in ``tallycast.operators``.
"""
