"""Scalar column expressions used across the operators."""
