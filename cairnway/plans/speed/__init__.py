"""Speed statistics over event-time windows, late data handling and speed models."""
