"""Utilities for distributing work across a cluster: size limits, checkpoints, grids, tiles and salting."""
