"""Spatial operators implemented as DataFrame transformations.

Inputs must have finite coordinates, ordered bounds (min <= max) and non-null keys. Use
``validation`` to prepare raw rows.
"""
