"""Jobs that span air, road and ship traffic."""
