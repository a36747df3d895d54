"""Training for scalers, trees, networks and clusters. Only parameters leave the executors."""
