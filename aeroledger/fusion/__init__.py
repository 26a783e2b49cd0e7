"""Integrate the four data sources, which describe the same aircraft but format codes and registrations differently."""
