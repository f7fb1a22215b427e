"""End-to-end jobs that store their results: export, cleaning, state names, the analysis
report, the dashboard refresh, the order fact table, validation and CSV ingest."""
