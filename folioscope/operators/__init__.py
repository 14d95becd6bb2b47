"""Reusable DataFrame transformations. They expect cleaned inputs and keep money and points as exact decimals."""
