"""DataFrame transformations for attribution, the actuals report and related analyses."""
