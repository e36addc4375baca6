"""Data marts for dashboards, built from the typed fund-transfer tables."""
