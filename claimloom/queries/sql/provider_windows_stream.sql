WITH claims AS ${on_time_claims},
${windowed}
${provider_windows}
HAVING window_end <= (SELECT max(event_ts) FROM claims) - INTERVAL 5 MINUTE
