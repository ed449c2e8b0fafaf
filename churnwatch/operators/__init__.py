"""DataFrame-in, DataFrame-out operators; they never collect rows to the driver."""
