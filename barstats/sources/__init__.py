"""Reading bar tables and export files, writing the bar store and CSV exports."""
