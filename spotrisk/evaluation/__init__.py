"""Model evaluation metrics. Scored rows need an ``is_spike`` label (0 or 1) and a non-null ``risk`` from 0 to 1."""
