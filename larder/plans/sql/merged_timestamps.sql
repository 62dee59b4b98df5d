SELECT ts FROM early_dim_timestamps UNION SELECT ts FROM dim_timestamps
