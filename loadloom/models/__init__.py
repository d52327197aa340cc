"""Demand models: distributed training and conversion to prediction columns."""
