"""Table operators: flattening, versions, time series, sinks and checks."""
