"""Column expressions shared by the batch and streaming jobs. All of them run in the JVM.

Building an expression costs one JVM call per node. Large expressions used in every micro-batch
are therefore memoized with `functools.cache`, which is safe because columns are immutable.
"""
