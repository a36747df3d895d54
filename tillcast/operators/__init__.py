"""DataFrame transformations that are independent of how and where their input is stored."""
