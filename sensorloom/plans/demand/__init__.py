"""Bike-share demand: hourly trip counts per ZIP code, feature engineering and next-day forecasts."""
