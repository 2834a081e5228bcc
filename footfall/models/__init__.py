"""Forecasting, clustering and scoring models trained on traffic data."""
