"""End-to-end jobs that read the chart tables from a folder and return results."""
