"""Forecasting, estimation and scoring models fitted to the observed data."""
