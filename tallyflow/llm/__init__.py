"""Operators that prepare text corpora for training language models.

Nothing outside this package imports it, so it can be left out of a deployment
that only runs the counter, router and monitoring jobs.
"""
