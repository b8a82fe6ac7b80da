"""Ride quotes: price accuracy, error features, encodings and hourly demand."""
