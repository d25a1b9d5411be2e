"""DataFrame transformations. They write no output; ``tallycast.plans`` chains them into jobs.

Two nested table layouts are used throughout. In both, row size is bounded by the number of
calendar periods:

* a *series* table has one row per series, with its values as arrays (see ``series``);
* a *path* table has one row per node and horizon, with its forecasts as arrays (see ``paths``).
"""
