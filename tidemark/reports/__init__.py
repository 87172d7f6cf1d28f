"""Reporting tables for the report sheets and the dashboard."""
