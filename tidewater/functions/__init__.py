"""functions of tidewater."""
