"""Jobs that train models on the weather archive and the hotel directory."""
