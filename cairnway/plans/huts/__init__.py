"""The hut catalogue: reports, CSV ingestion, messaging and geospatial analysis."""
