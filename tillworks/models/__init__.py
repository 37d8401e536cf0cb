"""Fitted models: segments, scores, forecasts and promotion plans."""
