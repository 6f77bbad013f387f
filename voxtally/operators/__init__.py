"""DataFrame-to-DataFrame operators.  None collects rows to the driver
except size-capped dictionary tables."""
