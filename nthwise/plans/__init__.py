"""Reusable DataFrame utilities that keep tasks balanced: group slicing, lookup joins and scratch tables."""
