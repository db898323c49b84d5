"""streaming of tidewater."""
