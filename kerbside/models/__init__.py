"""Models of driver pay, wait times, losses and demand, all fitted on aggregated trip data."""
