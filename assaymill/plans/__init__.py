"""Business logic for cleaning, reporting and modelling, as DataFrame transformations."""
