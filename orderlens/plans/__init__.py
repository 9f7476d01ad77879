"""The analyses, cleaning, ingestion, merge and report jobs, one module per subject."""
