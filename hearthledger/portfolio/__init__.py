"""Household portfolio holdings, valuations and returns."""
