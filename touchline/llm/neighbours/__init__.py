"""Approximate nearest neighbours by inner product: NN-descent and greedy graph search."""
