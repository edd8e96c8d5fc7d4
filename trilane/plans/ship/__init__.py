"""Ship traffic: vessel messages, stored positions and destination weather."""
