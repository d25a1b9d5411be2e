"""Weighted least squares reconciliation, which makes forecasts coherent across the hierarchy.

For each horizon and period, the bottom-level values minimise the sum over all nodes of

    (base forecast - sum of the bottom-level values under the node) ** 2 / variance.

``weights`` assigns a variance to every point of a path table, and ``solve`` reconciles it with one
of two distributed elimination solvers: ``network`` for the standard hierarchy, and ``tiled`` for
any other.
"""
