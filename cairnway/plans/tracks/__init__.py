"""Vehicle trajectory analysis based on time-ordered readings."""
