"""Models fitted to the log: ability, learning, outcome prediction and hint recommendation."""
