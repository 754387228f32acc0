CASE WHEN regexp_full_match(submit_ts, ${iso_instant}) THEN
  TRY_CAST(submit_ts || if(regexp_matches(submit_ts, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ)
    AT TIME ZONE 'UTC'
END
