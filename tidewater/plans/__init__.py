"""plans of tidewater."""
