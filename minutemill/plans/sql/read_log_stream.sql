SELECT seq, arrived_at, shipper, payload FROM raw_logs
