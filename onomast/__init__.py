"""Spark engine that labels personal names as male, female or both/unisex.

It consolidates messy labelled name files into a weighted dictionary, trains
a character n-gram classifier as a fallback, labels any table through the
dictionary first, and evaluates the result. See the README for the jobs.
"""
