"""MLlib models trained on the device fleet's data."""
