"""Boosted-tree models that predict the price regime of the next interval."""
