"""sources of tidewater."""
