"""Vehicle location analytics: base and site geofences, hut and vehicle proximity, traffic maps."""
