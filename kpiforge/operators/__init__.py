"""DataFrame operators: audits, cleaning, features, reports, time series, planning."""
