"""Gradient descent training for linear models. All row-level work uses distributed aggregations."""
