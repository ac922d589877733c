"""Distributed training of forecasters and policies."""
