"""Clustering model training, cluster assignment and evaluation."""
