"""Air traffic: aircraft state snapshots, flight history and airlines."""
