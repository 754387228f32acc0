ORDER BY epoch_us(event_ts) RANGE BETWEEN 1799999999 PRECEDING AND CURRENT ROW
