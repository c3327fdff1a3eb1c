"""Graph algorithms implemented as joins and aggregations.

Edges are DataFrames with `src` and `dst` columns of any orderable type. No step collects a node's
adjacency list, and every iteration is checkpointed to shared storage, so the algorithms tolerate
high-degree nodes and executor loss.
"""
