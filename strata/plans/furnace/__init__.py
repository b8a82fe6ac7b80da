"""Furnace process data: per-batch features, fault screening and temperature models."""
