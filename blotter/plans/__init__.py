"""Multi-step jobs: import of day documents, manual entry, export, normalisation, refresh."""
