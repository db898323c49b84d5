"""operators of tidewater."""
