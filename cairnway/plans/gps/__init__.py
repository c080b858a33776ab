"""GPS data jobs: normalisation, publishing, deduplication, archiving and monitoring."""
