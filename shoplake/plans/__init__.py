"""Multi-step shop jobs: generation, ingestion, cleaning, validation, refresh."""
