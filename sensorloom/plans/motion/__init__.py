"""Human activity recognition from phone motion sensors."""
