"""Road traffic: highway warnings and roadworks, collected in periodic polling runs."""
