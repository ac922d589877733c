"""Forecasters and policies: model weights, column-level scoring and the model storage table."""
