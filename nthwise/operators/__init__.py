"""Rank statistics and related operators, implemented as DataFrame transformations.

All operators use the same ordering: each duplicate value takes its own position, NaN sorts above infinity
and -0.0 is treated as 0.0. Ranks are 1-based, results are never interpolated, and nulls are skipped.
"""
