"""Survey operators on DataFrames: design, calibration, replicates, estimates,
reshaping, geometry and skew-safe ordering."""
