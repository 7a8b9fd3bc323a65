"""Regression, classification and forecasting models, fitted from mergeable partial aggregates."""
