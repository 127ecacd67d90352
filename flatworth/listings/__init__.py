"""Business rules for listings, implemented as DataFrame transformations."""
