"""MLlib models trained on the prepared reviews."""
