"""Airline fleet catalogs updated from flight-status feeds, with change logs and reports."""
