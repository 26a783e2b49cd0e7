"""Transponder (ADS-B) data: trace ingestion, consolidation to one identity per aircraft-day, and analytics."""
