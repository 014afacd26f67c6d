"""Experiments, searches, baselines and reports built from the operators."""
