"""The ticket tables and the raw CSV export."""
