"""Input tables and raw log files."""
