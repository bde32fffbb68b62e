"""Writers for alert folders, alert tables, databases and the raw archive."""
